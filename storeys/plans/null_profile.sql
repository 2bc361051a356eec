-- uses: takeoff_spec_clean, volume_elements
SELECT 'construction_object_id' AS column_name, count(*) FILTER (WHERE construction_object_id IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'object_name' AS column_name, count(*) FILTER (WHERE object_name IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'stage' AS column_name, count(*) FILTER (WHERE stage IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'model_id' AS column_name, count(*) FILTER (WHERE model_id IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'model_name' AS column_name, count(*) FILTER (WHERE model_name IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'version_index' AS column_name, count(*) FILTER (WHERE version_index IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'calc_id' AS column_name, count(*) FILTER (WHERE calc_id IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'model_version_element_id' AS column_name, count(*) FILTER (WHERE model_version_element_id IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'element_class' AS column_name, count(*) FILTER (WHERE element_class IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'section' AS column_name, count(*) FILTER (WHERE section IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'floor_label' AS column_name, count(*) FILTER (WHERE floor_label IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'floor' AS column_name, count(*) FILTER (WHERE floor IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'construction_object_section_id' AS column_name, count(*) FILTER (WHERE construction_object_section_id IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'morphotype' AS column_name, count(*) FILTER (WHERE morphotype IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'section_is_parking' AS column_name, count(*) FILTER (WHERE section_is_parking IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'floor_type' AS column_name, count(*) FILTER (WHERE floor_type IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'floor_is_parking' AS column_name, count(*) FILTER (WHERE floor_is_parking IS NULL) AS nulls, count(*) AS rows FROM volume_elements
UNION ALL
SELECT 'attrs.' || k AS column_name, (SELECT count(*) FROM volume_elements) - count(*) AS nulls,
       (SELECT count(*) FROM volume_elements) AS rows
FROM (SELECT unnest(map_keys(attrs)) AS k FROM volume_elements) GROUP BY k
