-- Distinct raw floor labels of the location family with their normalised title.
WITH r AS (
  SELECT DISTINCT pv.value_id, pv.value
  FROM param_values pv JOIN params p ON p.param_id = pv.param_id
  WHERE p.family = 'location' AND p.title = 'Этаж'
)
SELECT value AS floor_label,
       nullif(regexp_extract(value, 'Этаж[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]-?[0-9]+'), '') AS floor,
       count(*) AS uses
FROM r GROUP BY value
