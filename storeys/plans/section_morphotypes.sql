-- uses: takeoff_spec_clean, volume_elements
SELECT construction_object_id, stage, model_name, section, morphotype, count(DISTINCT (calc_id, model_version_element_id)) AS elements
FROM volume_elements WHERE section IS NOT NULL AND morphotype IS NOT NULL GROUP BY ALL
