-- (calc, element, parameter) holding two or more distinct stored values.
SELECT g.calc_id, g.model_version_element_id, g.param_id, p.family, p.title, g."values", g."rows"
FROM (
  SELECT calc_id, model_version_element_id, param_id, list_sort(list(DISTINCT value)) AS "values",
         count(*) AS "rows"
  FROM param_values GROUP BY ALL HAVING count(DISTINCT value) > 1
) g LEFT JOIN params p ON p.param_id = g.param_id
