-- uses: premise_parts, sellable
SELECT construction_object_id, stage, "set", model_version_element_id, lot_no, premise_no, name, kind,
       section, section_no, floor, lot_index, position, area, full_area
FROM sellable
