-- uses: takeoff_spec_clean, volume_elements
WITH e AS (
  SELECT construction_object_id, stage, calc_id, model_version_element_id,
         bool_or(section IS NULL) AS ns, bool_or(floor IS NULL) AS nf
  FROM volume_elements GROUP BY ALL
)
SELECT construction_object_id, stage, count(*) AS elements,
       count(*) FILTER (WHERE ns) AS no_section, count(*) FILTER (WHERE nf) AS no_floor
FROM e GROUP BY ALL
