-- uses: premise_parts
SELECT construction_object_id, stage, model_version_element_id, premise_no, name, floor, lot_part_no, lot_index
FROM premise_parts WHERE regexp_matches(premise_no, 'Ж3.3.2')
