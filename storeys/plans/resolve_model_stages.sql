-- Every (building, stage title) request resolved to its model stages, or reported as not found.
WITH req AS (
  SELECT DISTINCT o.construction_object_id, trim(s.title) AS stage
  FROM construction_objects o CROSS JOIN stages s
), ms AS (
  SELECT ms.model_stage_id, ms.construction_object_id, s.title AS stage
  FROM model_stages ms JOIN stages s ON s.stage_id = ms.stage_id
)
SELECT r.construction_object_id, r.stage, ms.model_stage_id, ms.model_stage_id IS NOT NULL AS found
FROM req r LEFT JOIN ms ON ms.construction_object_id = r.construction_object_id AND ms.stage = r.stage
