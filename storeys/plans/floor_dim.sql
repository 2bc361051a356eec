SELECT s.construction_object_id, f.construction_object_section_id, f.construction_object_floor_id,
       f.title AS floor, f.floor_type, f.is_parking AS floor_is_parking
FROM object_floors f JOIN object_sections s ON s.construction_object_section_id = f.construction_object_section_id
