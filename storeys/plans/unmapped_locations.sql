-- uses: takeoff_spec_clean, volume_elements
SELECT construction_object_id, stage, model_name, section, floor, 'morphotype' AS missing, count(DISTINCT (calc_id, model_version_element_id)) AS elements
FROM volume_elements WHERE section IS NOT NULL AND floor IS NOT NULL AND morphotype IS NULL GROUP BY ALL
UNION ALL
SELECT construction_object_id, stage, model_name, section, floor, 'floor_type' AS missing, count(DISTINCT (calc_id, model_version_element_id)) AS elements
FROM volume_elements WHERE section IS NOT NULL AND floor IS NOT NULL AND floor_type IS NULL GROUP BY ALL
