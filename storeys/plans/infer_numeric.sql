-- Per (family, title): how many non-empty values, how many plain numbers.
WITH r AS (
  SELECT DISTINCT pv.value_id, p.family, p.title, nullif(trim(pv.value), '') AS v
  FROM param_values pv JOIN params p ON p.param_id = pv.param_id
)
SELECT family, title, count(v) AS "values",
       count(v) FILTER (WHERE regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) AS numeric_values,
       count(v) > 0 AND count(v) = count(v) FILTER (WHERE regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) AS numeric
FROM r GROUP BY family, title
