-- uses: premise_parts, sellable
WITH sc AS (SELECT DISTINCT construction_object_id, stage FROM premise_parts),
s AS (
  SELECT construction_object_id, stage,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE true), 0) AS all_sets,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'flat'), 0) AS flat,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'retail'), 0) AS retail,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'pantry'), 0) AS pantry,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'flat' AND name = 'Терраса'), 0) AS terrace,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'flat' AND name = 'Терраса на земле'), 0) AS ground,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'flat' AND contains(name, 'Балкон')), 0) AS balcony,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'flat' AND contains(name, 'Лоджия')), 0) AS loggia,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'parking'), 0) AS parking,
    count(DISTINCT lot_no) FILTER (WHERE "set" = 'parking') AS stall_lots
  FROM sellable GROUP BY ALL
), p AS (
  SELECT construction_object_id, stage,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE kind = 'МОП'), 0) AS common,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE kind = 'Технические помещения'), 0) AS technical,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE floor = 3 AND category IS NOT NULL), 0) AS f3,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE floor = 3 AND category IS NOT NULL AND kind IS DISTINCT FROM 'МОП'), 0) AS f3_private,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE category = 'Паркинг' AND contains(name, 'Автостоянк')), 0) AS hall
  FROM premise_parts GROUP BY ALL
), j AS (
  SELECT sc.construction_object_id, sc.stage,
    CAST(coalesce(s.all_sets, 0) AS DOUBLE) AS v1, CAST(coalesce(s.flat, 0) AS DOUBLE) AS v2,
    CAST(coalesce(s.retail, 0) AS DOUBLE) AS v3, CAST(coalesce(s.pantry, 0) AS DOUBLE) AS v4,
    CAST(coalesce(s.terrace, 0) AS DOUBLE) AS v5, CAST(coalesce(s.ground, 0) AS DOUBLE) AS v6,
    CAST(coalesce(s.balcony, 0) AS DOUBLE) AS v7, CAST(coalesce(s.loggia, 0) AS DOUBLE) AS v8,
    round_even(CAST(p.common AS DOUBLE) * 100, 0) / 100 AS v9,
    round_even(CAST(p.technical AS DOUBLE) * 100, 0) / 100 AS v10,
    CAST(p.f3 AS DOUBLE) AS v11, CAST(p.f3_private AS DOUBLE) AS v12, CAST(p.hall AS DOUBLE) AS v13,
    CAST(coalesce(s.parking, 0) AS DOUBLE) AS v14, CAST(coalesce(s.stall_lots, 0) AS DOUBLE) AS v15
  FROM sc
  LEFT JOIN s ON s.construction_object_id = sc.construction_object_id AND s.stage = sc.stage
  LEFT JOIN p ON p.construction_object_id = sc.construction_object_id AND p.stage = sc.stage
)
SELECT construction_object_id, stage, ordinal, value FROM (
  SELECT construction_object_id, stage,
         unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16]) AS ordinal,
         unnest([v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15,
                 CASE WHEN v15 > 0 THEN round_even(v14 / v15 * 100, 0) / 100 ELSE 0.0 END]) AS value
  FROM j
)
