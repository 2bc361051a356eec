-- Elements of the current premises calculations holding two different values under one title.
WITH scopes AS (
  SELECT ms.model_stage_id, ms.construction_object_id, s.title AS stage
  FROM model_stages ms JOIN stages s ON s.stage_id = ms.stage_id
),
candidates AS (
  SELECT sc.construction_object_id, sc.stage, v.model_version_id, v.version_index
  FROM models m
  JOIN scopes sc ON sc.model_stage_id = m.model_stage_id
  JOIN model_versions v ON v.model_id = m.model_id
  WHERE m.model_type = 'premise' AND coalesce(m.is_archived, false) = false
),
picked AS (
  SELECT * FROM candidates
  QUALIFY version_index = max(version_index) OVER (PARTITION BY construction_object_id, stage)
),
newest AS (
  SELECT model_version_id, calc_id FROM calcs
  QUALIFY row_number() OVER (PARTITION BY model_version_id ORDER BY created_at DESC NULLS LAST, calc_id) = 1
),
chosen AS (
  SELECT p.construction_object_id, p.stage, n.calc_id
  FROM picked p JOIN newest n ON n.model_version_id = p.model_version_id
),
vals AS (
  SELECT DISTINCT c.construction_object_id, c.stage, pv.calc_id, pv.model_version_element_id, pr.title,
         nullif(trim(pv.value), '') AS v
  FROM param_values pv
  JOIN params pr ON pr.param_id = pv.param_id AND pr.family = 'premise'
  JOIN chosen c ON c.calc_id = pv.calc_id
)
SELECT construction_object_id, stage, calc_id, model_version_element_id, list_sort(list(title)) AS conflicts
FROM (
  SELECT construction_object_id, stage, calc_id, model_version_element_id, title
  FROM vals WHERE v IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT v) > 1
)
GROUP BY ALL
