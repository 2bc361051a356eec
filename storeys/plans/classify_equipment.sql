-- uses: premise_parts, equipment
SELECT construction_object_id, stage, model_version_element_id, name, system FROM equipment
