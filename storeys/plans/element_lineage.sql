-- uses: takeoff_spec_clean, volume_calcs, elements_of_class
SELECT c.construction_object_id, o.name AS object_name, c.stage, c.model_id, c.model_name, c.version_index,
       e.calc_id, e.model_version_element_id
FROM elements_of_class e JOIN volume_calcs c ON c.calc_id = e.calc_id
LEFT JOIN construction_objects o ON o.construction_object_id = c.construction_object_id
