-- uses: select_version, latest_calc
-- Lots of each premises model's version in use against those of the version before.
WITH known AS (
  SELECT u.construction_object_id, u.stage, u.model_id, v.version_index, c.calc_id,
         v.version_index = u.version_index AS is_new
  FROM (SELECT DISTINCT construction_object_id, stage, model_id, version_index FROM select_version) u
  JOIN model_versions v ON v.model_id = u.model_id AND v.version_index <= u.version_index
  JOIN latest_calc c ON c.model_version_id = v.model_version_id
  WHERE c.calc_id IN (SELECT calc_id FROM param_values)
  QUALIFY row_number() OVER (PARTITION BY u.model_id, v.version_index = u.version_index
                             ORDER BY v.version_index DESC, v.model_version_id) = 1
), pairs AS (
  SELECT n.construction_object_id, n.stage, n.model_id, o.version_index AS old_version,
         n.version_index AS new_version, o.calc_id AS old_calc, n.calc_id AS new_calc
  FROM known n JOIN known o ON o.model_id = n.model_id AND n.is_new AND NOT o.is_new
), cells AS (
  SELECT pv.calc_id, pv.model_version_element_id AS element, pr.title, min(nullif(trim(pv.value), '')) AS v,
         count(DISTINCT nullif(trim(pv.value), '')) AS n
  FROM param_values pv JOIN params pr ON pr.param_id = pv.param_id AND pr.family = 'premise'
  WHERE pv.calc_id IN (SELECT calc_id FROM known)
  GROUP BY ALL
), parts AS (
  SELECT calc_id, element,
         max(v) FILTER (WHERE title = 'Назначение') AS destination,
         max(v) FILTER (WHERE title = 'Вид помещения') AS kind,
         max(v) FILTER (WHERE title = 'Тип квартиры для продаж') AS sales_type,
         max(v) FILTER (WHERE title = 'Номер квартиры') AS lot_no,
         max(v) FILTER (WHERE title = 'Площадь помещения' AND regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) AS area,
         max(v) FILTER (WHERE title = 'Количество комнат' AND regexp_full_match(v, '-?[0-9]+(\.0+)?')) AS rooms
  FROM cells GROUP BY calc_id, element HAVING max(n) <= 1
), sets AS (
  SELECT *, CASE destination WHEN 'Жилье' THEN 'flat' WHEN 'Ритейл' THEN 'retail' WHEN 'Кладовки' THEN 'pantry' END AS "set"
  FROM parts WHERE sales_type IS DISTINCT FROM 'МОП'
  UNION ALL
  SELECT *, 'parking' FROM parts WHERE kind = 'Машино-место'
), lots AS (
  SELECT calc_id, "set", lot_no, round(coalesce(sum(CAST(area AS DOUBLE)), 0), 2) AS area,
         min(CAST(CAST(rooms AS DOUBLE) AS INTEGER)) AS rooms
  FROM sets WHERE "set" IS NOT NULL AND lot_no IS NOT NULL GROUP BY calc_id, "set", lot_no
), listed AS (
  SELECT DISTINCT p.*, l."set", l.lot_no FROM pairs p JOIN lots l ON l.calc_id = p.old_calc OR l.calc_id = p.new_calc
)
SELECT k.construction_object_id, k.stage, k.model_id, k.old_version, k.new_version, k."set", k.lot_no,
       CASE WHEN o.lot_no IS NULL THEN 'added' WHEN n.lot_no IS NULL THEN 'removed'
            WHEN o.area <> n.area OR o.rooms IS DISTINCT FROM n.rooms THEN 'changed' ELSE 'unchanged' END AS change,
       o.area AS old_area, n.area AS new_area, round(coalesce(n.area, 0) - coalesce(o.area, 0), 2) AS area_delta,
       o.rooms AS old_rooms, n.rooms AS new_rooms
FROM listed k
LEFT JOIN lots o ON o.calc_id = k.old_calc AND o."set" = k."set" AND o.lot_no = k.lot_no
LEFT JOIN lots n ON n.calc_id = k.new_calc AND n."set" = k."set" AND n.lot_no = k.lot_no
