SELECT construction_object_id, construction_object_section_id, title AS section,
       section_type AS morphotype, is_parking AS section_is_parking
FROM object_sections
