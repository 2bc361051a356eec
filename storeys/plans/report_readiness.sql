-- uses: select_version, latest_version, latest_calc, premise_parts, takeoff_spec_clean, volume_elements
-- The first thing that each building, stage and model type lacks for its reports.
WITH scopes AS (
  SELECT ms.model_stage_id, ms.construction_object_id, s.title AS stage
  FROM model_stages ms JOIN stages s ON s.stage_id = ms.stage_id
), wanted AS (
  SELECT DISTINCT o.construction_object_id, s.title AS stage, k.model_type
  FROM construction_objects o CROSS JOIN stages s CROSS JOIN (VALUES ('premise'), ('volumes')) k(model_type)
), active AS (
  SELECT sc.construction_object_id, sc.stage, m.model_type, count(*) AS models
  FROM models m JOIN scopes sc ON sc.model_stage_id = m.model_stage_id
  WHERE (m.model_type = 'premise' AND coalesce(m.is_archived, false) = false)
     OR (m.model_type = 'volumes' AND m.is_archived IS NULL)
  GROUP BY ALL
), used AS (
  SELECT u.construction_object_id, u.stage, u.model_type, max(u.version_index) AS version_index,
         max(c.created_at) AS calculated_at
  FROM (SELECT construction_object_id, stage, 'premise' AS model_type, model_version_id, version_index FROM select_version
        UNION ALL
        SELECT construction_object_id, stage, 'volumes', model_version_id, version_index FROM latest_version) u
  LEFT JOIN latest_calc c ON c.model_version_id = u.model_version_id
  GROUP BY ALL
), filled AS (
  SELECT DISTINCT construction_object_id, stage, 'premise' AS model_type FROM premise_parts
  UNION ALL
  SELECT DISTINCT construction_object_id, stage, 'volumes' FROM volume_elements
)
SELECT w.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM scopes s WHERE s.construction_object_id = w.construction_object_id
                                                      AND s.stage = w.stage) THEN 'no stage'
            WHEN a.models IS NULL THEN 'no model' WHEN u.version_index IS NULL THEN 'no version'
            WHEN u.calculated_at IS NULL THEN 'no calculation' WHEN f.stage IS NULL THEN 'no rows'
            ELSE 'ready' END AS status,
       coalesce(a.models, 0) AS models, u.version_index, u.calculated_at
FROM wanted w
LEFT JOIN active a USING (construction_object_id, stage, model_type)
LEFT JOIN used u USING (construction_object_id, stage, model_type)
LEFT JOIN filled f USING (construction_object_id, stage, model_type)
