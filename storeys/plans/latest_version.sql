-- Highest version per (model stage, volumes model name), ties kept.
SELECT ms.construction_object_id, s.title AS stage, m.name AS model_name, m.model_id, v.model_version_id, v.version_index
FROM models m
JOIN model_versions v ON v.model_id = m.model_id
LEFT JOIN model_stages ms ON ms.model_stage_id = m.model_stage_id
LEFT JOIN stages s ON s.stage_id = ms.stage_id
WHERE m.model_type = 'volumes' AND m.is_archived IS NULL
QUALIFY v.version_index = max(v.version_index) OVER (PARTITION BY m.model_stage_id, m.name)
