-- uses: premise_parts
SELECT construction_object_id, stage, model_version_element_id, destination, premise_to, part_to,
       premise_from, part_from, side
FROM premise_parts
WHERE destination = 'Окно' AND (coalesce(contains(part_to, 'Ж'), false) OR coalesce(contains(part_from, 'Ж'), false))
