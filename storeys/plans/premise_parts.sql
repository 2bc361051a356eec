-- Premise parts: one typed row per element of each scope's current premises calculation.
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
),
conflicted AS (
  SELECT DISTINCT calc_id, model_version_element_id
  FROM vals WHERE v IS NOT NULL
  GROUP BY calc_id, model_version_element_id, title
  HAVING count(DISTINCT v) > 1
),
wide AS (
  SELECT construction_object_id, stage, calc_id, model_version_element_id,
    max(v) FILTER (WHERE title = 'Имя') AS name,
    max(v) FILTER (WHERE title = 'Назначение') AS destination,
    max(v) FILTER (WHERE title = 'Вид помещения') AS kind,
    max(v) FILTER (WHERE title = 'Категория') AS category,
    max(v) FILTER (WHERE title = 'Номер квартиры') AS lot_no,
    max(v) FILTER (WHERE title = 'Номер помещения квартиры') AS lot_part_no,
    max(v) FILTER (WHERE title = 'Номер помещения') AS premise_no,
    max(v) FILTER (WHERE title = 'Номер секции') AS section,
    max(v) FILTER (WHERE title = 'Секция число') AS section_no,
    max(v) FILTER (WHERE title = 'Этаж') AS floor,
    max(v) FILTER (WHERE title = 'Индекс квартиры') AS lot_index,
    max(v) FILTER (WHERE title = 'Позиция') AS position,
    max(v) FILTER (WHERE title = 'Тип квартиры') AS flat_type,
    max(v) FILTER (WHERE title = 'Тип квартиры для продаж') AS sales_type,
    max(v) FILTER (WHERE title = 'Количество комнат') AS rooms,
    max(v) FILTER (WHERE title = 'Количество комнат для продаж') AS sales_rooms,
    max(v) FILTER (WHERE title = 'Площадь помещения') AS area,
    max(v) FILTER (WHERE title = 'Площадь квартиры без коэффициентов') AS full_area,
    max(v) FILTER (WHERE title = 'Площадь без летних помещений') AS indoor_area,
    max(v) FILTER (WHERE title = 'Площадь летних') AS summer_area,
    max(v) FILTER (WHERE title = 'Площадь квартиры жилая') AS living_area,
    max(v) FILTER (WHERE title = 'Площадь квартиры общая') AS weighted_area,
    max(v) FILTER (WHERE title = 'Площадь балкона') AS balcony_area,
    max(v) FILTER (WHERE title = 'Площадь террасы') AS terrace_area,
    max(v) FILTER (WHERE title = 'Площадь теплой лоджии') AS warm_loggia_area,
    max(v) FILTER (WHERE title = 'Площадь холодной лоджии') AS cold_loggia_area,
    max(v) FILTER (WHERE title = 'Номер помещения To') AS premise_to,
    max(v) FILTER (WHERE title = 'Номер помещения From') AS premise_from,
    max(v) FILTER (WHERE title = 'Номер части помещения To') AS part_to,
    max(v) FILTER (WHERE title = 'Номер части помещения From') AS part_from,
    max(v) FILTER (WHERE title = 'Сторона света') AS side,
    max(v) FILTER (WHERE title = 'Антресоль') AS flag_0,
    max(v) FILTER (WHERE title = 'Балкон') AS flag_1,
    max(v) FILTER (WHERE title = 'Второй свет') AS flag_2,
    max(v) FILTER (WHERE title = 'Дуплекс') AS flag_3,
    max(v) FILTER (WHERE title = 'Летняя кухня на крыше') AS flag_4,
    max(v) FILTER (WHERE title = 'Лоджия (теплая)') AS flag_5,
    max(v) FILTER (WHERE title = 'Лоджия (холодная)') AS flag_6,
    max(v) FILTER (WHERE title = 'Отдельный вход') AS flag_7,
    max(v) FILTER (WHERE title = 'Пентхаус') AS flag_8,
    max(v) FILTER (WHERE title = 'С цокольным этажом') AS flag_9,
    max(v) FILTER (WHERE title = 'Свободная планировка') AS flag_10,
    max(v) FILTER (WHERE title = 'Терраса на земле') AS flag_11,
    max(v) FILTER (WHERE title = 'Терраса на кровле') AS flag_12
  FROM vals
  WHERE NOT EXISTS (
    SELECT 1 FROM conflicted k
    WHERE k.calc_id = vals.calc_id AND k.model_version_element_id = vals.model_version_element_id)
  GROUP BY construction_object_id, stage, calc_id, model_version_element_id
)
SELECT construction_object_id, stage, calc_id, model_version_element_id,
  name,
  destination,
  kind,
  category,
  lot_no,
  lot_part_no,
  premise_no,
  section,
  CASE WHEN (CASE WHEN regexp_full_match(section_no, '-?[0-9]+(\.[0-9]+)?') THEN CAST(section_no AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(section_no, '-?[0-9]+(\.[0-9]+)?') THEN CAST(section_no AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(section_no, '-?[0-9]+(\.[0-9]+)?') THEN CAST(section_no AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_full_match(section_no, '-?[0-9]+(\.[0-9]+)?') THEN CAST(section_no AS DOUBLE) END AS INTEGER) END AS section_no,
  CASE WHEN (CASE WHEN regexp_full_match(floor, '-?[0-9]+(\.[0-9]+)?') THEN CAST(floor AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(floor, '-?[0-9]+(\.[0-9]+)?') THEN CAST(floor AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(floor, '-?[0-9]+(\.[0-9]+)?') THEN CAST(floor AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_full_match(floor, '-?[0-9]+(\.[0-9]+)?') THEN CAST(floor AS DOUBLE) END AS INTEGER) END AS floor,
  CASE WHEN (CASE WHEN regexp_full_match(lot_index, '-?[0-9]+(\.[0-9]+)?') THEN CAST(lot_index AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(lot_index, '-?[0-9]+(\.[0-9]+)?') THEN CAST(lot_index AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(lot_index, '-?[0-9]+(\.[0-9]+)?') THEN CAST(lot_index AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_full_match(lot_index, '-?[0-9]+(\.[0-9]+)?') THEN CAST(lot_index AS DOUBLE) END AS INTEGER) END AS lot_index,
  CASE WHEN (CASE WHEN regexp_full_match(position, '-?[0-9]+(\.[0-9]+)?') THEN CAST(position AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(position, '-?[0-9]+(\.[0-9]+)?') THEN CAST(position AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(position, '-?[0-9]+(\.[0-9]+)?') THEN CAST(position AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_full_match(position, '-?[0-9]+(\.[0-9]+)?') THEN CAST(position AS DOUBLE) END AS INTEGER) END AS position,
  flat_type,
  sales_type,
  CASE WHEN (CASE WHEN regexp_full_match(rooms, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rooms AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(rooms, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rooms AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(rooms, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rooms AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_full_match(rooms, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rooms AS DOUBLE) END AS INTEGER) END AS rooms,
  CASE WHEN (CASE WHEN regexp_full_match(sales_rooms, '-?[0-9]+(\.[0-9]+)?') THEN CAST(sales_rooms AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(sales_rooms, '-?[0-9]+(\.[0-9]+)?') THEN CAST(sales_rooms AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(sales_rooms, '-?[0-9]+(\.[0-9]+)?') THEN CAST(sales_rooms AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_full_match(sales_rooms, '-?[0-9]+(\.[0-9]+)?') THEN CAST(sales_rooms AS DOUBLE) END AS INTEGER) END AS sales_rooms,
  CASE WHEN regexp_full_match(area, '-?[0-9]+(\.[0-9]+)?') THEN CAST(area AS DOUBLE) END AS area,
  CASE WHEN regexp_full_match(full_area, '-?[0-9]+(\.[0-9]+)?') THEN CAST(full_area AS DOUBLE) END AS full_area,
  CASE WHEN regexp_full_match(indoor_area, '-?[0-9]+(\.[0-9]+)?') THEN CAST(indoor_area AS DOUBLE) END AS indoor_area,
  CASE WHEN regexp_full_match(summer_area, '-?[0-9]+(\.[0-9]+)?') THEN CAST(summer_area AS DOUBLE) END AS summer_area,
  CASE WHEN regexp_full_match(living_area, '-?[0-9]+(\.[0-9]+)?') THEN CAST(living_area AS DOUBLE) END AS living_area,
  CASE WHEN regexp_full_match(weighted_area, '-?[0-9]+(\.[0-9]+)?') THEN CAST(weighted_area AS DOUBLE) END AS weighted_area,
  CASE WHEN regexp_full_match(balcony_area, '-?[0-9]+(\.[0-9]+)?') THEN CAST(balcony_area AS DOUBLE) END AS balcony_area,
  CASE WHEN regexp_full_match(terrace_area, '-?[0-9]+(\.[0-9]+)?') THEN CAST(terrace_area AS DOUBLE) END AS terrace_area,
  CASE WHEN regexp_full_match(warm_loggia_area, '-?[0-9]+(\.[0-9]+)?') THEN CAST(warm_loggia_area AS DOUBLE) END AS warm_loggia_area,
  CASE WHEN regexp_full_match(cold_loggia_area, '-?[0-9]+(\.[0-9]+)?') THEN CAST(cold_loggia_area AS DOUBLE) END AS cold_loggia_area,
  premise_to,
  premise_from,
  part_to,
  part_from,
  side,
  list_filter([CASE WHEN (CASE WHEN regexp_full_match(flag_0, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_0 AS DOUBLE) END) <> 0 THEN 'Антресоль' END, CASE WHEN (CASE WHEN regexp_full_match(flag_1, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_1 AS DOUBLE) END) <> 0 THEN 'Балкон' END, CASE WHEN (CASE WHEN regexp_full_match(flag_2, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_2 AS DOUBLE) END) <> 0 THEN 'Второй свет' END, CASE WHEN (CASE WHEN regexp_full_match(flag_3, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_3 AS DOUBLE) END) <> 0 THEN 'Дуплекс' END, CASE WHEN (CASE WHEN regexp_full_match(flag_4, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_4 AS DOUBLE) END) <> 0 THEN 'Летняя кухня на крыше' END, CASE WHEN (CASE WHEN regexp_full_match(flag_5, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_5 AS DOUBLE) END) <> 0 THEN 'Лоджия (теплая)' END, CASE WHEN (CASE WHEN regexp_full_match(flag_6, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_6 AS DOUBLE) END) <> 0 THEN 'Лоджия (холодная)' END, CASE WHEN (CASE WHEN regexp_full_match(flag_7, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_7 AS DOUBLE) END) <> 0 THEN 'Отдельный вход' END, CASE WHEN (CASE WHEN regexp_full_match(flag_8, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_8 AS DOUBLE) END) <> 0 THEN 'Пентхаус' END, CASE WHEN (CASE WHEN regexp_full_match(flag_9, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_9 AS DOUBLE) END) <> 0 THEN 'С цокольным этажом' END, CASE WHEN (CASE WHEN regexp_full_match(flag_10, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_10 AS DOUBLE) END) <> 0 THEN 'Свободная планировка' END, CASE WHEN (CASE WHEN regexp_full_match(flag_11, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_11 AS DOUBLE) END) <> 0 THEN 'Терраса на земле' END, CASE WHEN (CASE WHEN regexp_full_match(flag_12, '-?[0-9]+(\.[0-9]+)?') THEN CAST(flag_12 AS DOUBLE) END) <> 0 THEN 'Терраса на кровле' END], lambda x: x IS NOT NULL) AS flags
FROM wide
