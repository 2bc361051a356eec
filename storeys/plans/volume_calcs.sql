-- Newest calculation of each latest volumes model version, with lineage.
WITH scopes AS (
  SELECT ms.model_stage_id, ms.construction_object_id, s.title AS stage
  FROM model_stages ms JOIN stages s ON s.stage_id = ms.stage_id
), latest AS (
  SELECT sc.construction_object_id, sc.stage, m.model_id, m.name AS model_name, v.model_version_id, v.version_index
  FROM models m
  JOIN model_versions v ON v.model_id = m.model_id
  LEFT JOIN scopes sc ON sc.model_stage_id = m.model_stage_id
  WHERE m.model_type = 'volumes' AND m.is_archived IS NULL
  QUALIFY v.version_index = max(v.version_index) OVER (PARTITION BY m.model_stage_id, m.name)
), newest AS (
  SELECT model_version_id, calc_id FROM calcs
  QUALIFY row_number() OVER (PARTITION BY model_version_id ORDER BY created_at DESC NULLS LAST, calc_id) = 1
)
SELECT l.*, n.calc_id FROM latest l JOIN newest n ON n.model_version_id = l.model_version_id
