-- Premises versions per (building, stage): the highest version index over all active premise models, ties kept.
WITH scopes AS (
  SELECT ms.model_stage_id, ms.construction_object_id, s.title AS stage
  FROM model_stages ms JOIN stages s ON s.stage_id = ms.stage_id
)
SELECT sc.construction_object_id, sc.stage, m.model_id, m.name AS model_name, v.model_version_id, v.version_index
FROM models m
JOIN scopes sc ON sc.model_stage_id = m.model_stage_id
JOIN model_versions v ON v.model_id = m.model_id
WHERE m.model_type = 'premise' AND coalesce(m.is_archived, false) = false
QUALIFY v.version_index = max(v.version_index) OVER (PARTITION BY sc.construction_object_id, sc.stage)
