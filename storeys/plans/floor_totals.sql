-- uses: takeoff_spec_clean, volume_elements
WITH m AS (SELECT DISTINCT element_class, unnest(measures) AS measure FROM takeoff_spec_clean),
x AS (
  SELECT e.element_class, m.measure, e.construction_object_id, e.object_name, e.stage,
         coalesce(e.morphotype, 'Не заполнено') AS morphotype, coalesce(e.section, 'Не заполнено') AS section,
         coalesce(e.floor, 'Не заполнено') AS floor, coalesce(e.floor_type, 'Не заполнено') AS floor_type,
         CASE WHEN m.measure = 'Количество' THEN 1.0 ELSE coalesce(CASE WHEN regexp_full_match(e.attrs[m.measure], '-?[0-9]+(\.[0-9]+)?') THEN CAST(e.attrs[m.measure] AS DOUBLE) END, 0.0) END AS amount
  FROM volume_elements e JOIN m ON m.element_class = e.element_class
)
SELECT element_class, measure, construction_object_id, min(object_name) AS object_name, stage, morphotype,
       section, floor, floor_type, CAST(sum(CAST(amount AS DOUBLE)) AS DOUBLE) AS total
FROM x GROUP BY element_class, measure, construction_object_id, stage, morphotype, section, floor, floor_type
