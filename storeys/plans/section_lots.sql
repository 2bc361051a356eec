-- uses: premise_parts, sellable
SELECT construction_object_id, stage, model_version_element_id, lot_no, section, kind
FROM sellable WHERE "set" = 'pantry' AND section_no = 4
