-- uses: latest_version, latest_calc, takeoff_spec_clean
-- Totals of each take-off measure in each volumes model's latest version and the version before.
WITH known AS (
  SELECT u.construction_object_id, u.stage, u.model_id, u.model_name, v.version_index, c.calc_id,
         v.version_index = u.version_index AS is_new
  FROM (SELECT DISTINCT construction_object_id, stage, model_id, model_name, version_index FROM latest_version) u
  JOIN model_versions v ON v.model_id = u.model_id AND v.version_index <= u.version_index
  JOIN latest_calc c ON c.model_version_id = v.model_version_id
  WHERE c.calc_id IN (SELECT calc_id FROM param_values)
  QUALIFY row_number() OVER (PARTITION BY u.model_id, v.version_index = u.version_index
                             ORDER BY v.version_index DESC, v.model_version_id) = 1
), pairs AS (
  SELECT n.construction_object_id, n.stage, n.model_id, n.model_name, o.version_index AS old_version,
         n.version_index AS new_version, o.calc_id AS old_calc, n.calc_id AS new_calc
  FROM known n JOIN known o ON o.model_id = n.model_id AND n.is_new AND NOT o.is_new
), m AS (
  SELECT DISTINCT element_class, unnest(measures) AS measure FROM takeoff_spec_clean
), firsts AS (
  SELECT pv.calc_id, pv.model_version_element_id AS element, pr.title, trim(pv.value) AS v
  FROM param_values pv JOIN params pr ON pr.param_id = pv.param_id
   AND pr.family IN ('recognition', 'standard', 'calculation', 'location')
  WHERE pv.calc_id IN (SELECT calc_id FROM known)
  QUALIFY row_number() OVER (
    PARTITION BY pv.calc_id, pv.model_version_element_id, pr.title
    ORDER BY list_position(['recognition', 'standard', 'calculation', 'location'], pr.family),
             pv.value_id, trim(pv.value), pv.value) = 1
), amounts AS (
  SELECT c.calc_id, m.element_class, m.measure,
         CASE WHEN m.measure = 'Количество' THEN 1.0
              WHEN regexp_full_match(f.v, '-?[0-9]+(\.[0-9]+)?') THEN CAST(f.v AS DOUBLE) ELSE 0.0 END AS amount
  FROM firsts c JOIN m ON c.title = 'Имя СК' AND c.v = m.element_class
  LEFT JOIN firsts f ON f.calc_id = c.calc_id AND f.element = c.element AND f.title = m.measure
), totals AS (
  SELECT p.construction_object_id, p.stage, p.model_id, p.model_name, p.old_version, p.new_version,
         a.element_class, a.measure,
         coalesce(sum(CAST(a.amount AS DOUBLE)) FILTER (WHERE a.calc_id = p.old_calc), 0) AS old_total,
         coalesce(sum(CAST(a.amount AS DOUBLE)) FILTER (WHERE a.calc_id = p.new_calc), 0) AS new_total
  FROM pairs p JOIN amounts a ON a.calc_id = p.old_calc OR a.calc_id = p.new_calc
  GROUP BY ALL
)
SELECT *, round(new_total - old_total, 3) AS delta,
       round(new_total - old_total, 3) / nullif(old_total, 0) * 100 AS delta_pct
FROM totals
