-- uses: takeoff_spec_clean, volume_elements
WITH r AS (SELECT DISTINCT element_class, group_keys, unnest(measures) AS measure FROM takeoff_spec_clean),
rel AS (SELECT name AS object_name, min(release_name) AS release_name FROM construction_objects GROUP BY name),
x AS (
  SELECT e.object_name, e.stage, e.element_class, r.group_keys,
         list_transform(r.group_keys, lambda k: coalesce(nullif(trim(e.attrs[k]), ''), 'Не заполнено')) AS group_values,
         r.measure, CASE WHEN r.measure = 'Количество' THEN 1.0 ELSE coalesce(CASE WHEN regexp_full_match(e.attrs[r.measure], '-?[0-9]+(\.[0-9]+)?') THEN CAST(e.attrs[r.measure] AS DOUBLE) END, 0.0) END AS amount
  FROM volume_elements e JOIN r ON r.element_class = e.element_class
), g AS (
  SELECT object_name, stage, element_class, group_keys, group_values, measure,
         CAST(sum(CAST(amount AS DOUBLE)) AS DOUBLE) AS value
  FROM x GROUP BY ALL
)
SELECT g.*, rel.release_name FROM g LEFT JOIN rel ON rel.object_name = g.object_name
