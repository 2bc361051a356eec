-- uses: takeoff_spec_clean, volume_elements
SELECT construction_object_id, object_name, stage, model_id, model_name, version_index, calc_id,
       model_version_element_id, element_class, coalesce(section, 'Не заполнено') AS section, floor_label,
       coalesce(floor, 'Не заполнено') AS floor, construction_object_section_id,
       coalesce(morphotype, 'Не заполнено') AS morphotype, section_is_parking,
       coalesce(floor_type, 'Не заполнено') AS floor_type, floor_is_parking, attrs
FROM volume_elements
