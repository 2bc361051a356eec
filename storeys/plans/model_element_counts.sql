-- uses: takeoff_spec_clean, volume_elements
SELECT construction_object_id, stage, model_name, version_index, count(DISTINCT (calc_id, model_version_element_id)) AS elements
FROM volume_elements GROUP BY ALL
