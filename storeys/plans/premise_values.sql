-- Titled value rows of each scope's current premises calculation, distinct, values as stored.
WITH scopes AS (
  SELECT ms.model_stage_id, ms.construction_object_id, s.title AS stage
  FROM model_stages ms JOIN stages s ON s.stage_id = ms.stage_id
), picked AS (
  SELECT sc.construction_object_id, sc.stage, v.model_version_id
  FROM models m JOIN scopes sc ON sc.model_stage_id = m.model_stage_id
  JOIN model_versions v ON v.model_id = m.model_id
  WHERE m.model_type = 'premise' AND coalesce(m.is_archived, false) = false
  QUALIFY v.version_index = max(v.version_index) OVER (PARTITION BY sc.construction_object_id, sc.stage)
), newest AS (
  SELECT model_version_id, calc_id FROM calcs
  QUALIFY row_number() OVER (PARTITION BY model_version_id ORDER BY created_at DESC NULLS LAST, calc_id) = 1
), chosen AS (
  SELECT p.construction_object_id, p.stage, n.calc_id FROM picked p JOIN newest n USING (model_version_id)
)
SELECT DISTINCT c.construction_object_id, c.stage, pv.calc_id, pv.model_version_element_id, pv.param_id,
       pr.title, pv.value
FROM param_values pv JOIN chosen c ON c.calc_id = pv.calc_id
LEFT JOIN params pr ON pr.param_id = pv.param_id
