-- Active premise models (not archived: false or null) with building and stage.
SELECT m.model_id, m.name AS model_name, m.model_type, ms.construction_object_id, s.title AS stage, m.is_archived
FROM models m
LEFT JOIN model_stages ms ON ms.model_stage_id = m.model_stage_id
LEFT JOIN stages s ON s.stage_id = ms.stage_id
WHERE m.model_type = 'premise' AND coalesce(m.is_archived, false) = false
