-- uses: premise_parts, sellable
WITH sc AS (SELECT DISTINCT construction_object_id, stage FROM premise_parts),
g AS (
  SELECT construction_object_id, stage,
    CAST(coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'flat'), 0) AS DOUBLE) AS flat,
    CAST(coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'flat' AND name IN ('Балкон', 'Лоджия', 'Лоджия (холодная)', 'Терраса на земле', 'Терраса') AND NOT contains(name, 'Терраса')), 0) AS DOUBLE) AS summer,
    CAST(coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'flat' AND name IN ('Балкон', 'Лоджия', 'Лоджия (холодная)', 'Терраса на земле', 'Терраса') AND contains(name, 'Терраса')), 0) AS DOUBLE) AS terr,
    CAST(coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'retail'), 0) AS DOUBLE) AS retail,
    CAST(coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'retail' AND regexp_matches(lot_no, '.-')), 0) AS DOUBLE) AS retail_below,
    CAST(coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'parking'), 0) AS DOUBLE) AS parking,
    CAST(coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'parking' AND floor <= -1), 0) AS DOUBLE) AS parking_below,
    CAST(coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'pantry'), 0) AS DOUBLE) AS pantry,
    CAST(coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'pantry' AND floor <= -1), 0) AS DOUBLE) AS pantry_below,
    count(DISTINCT lot_no) FILTER (WHERE "set" = 'flat') AS n_flat,
    count(DISTINCT lot_no) FILTER (WHERE "set" = 'retail') AS n_retail,
    count(DISTINCT lot_no) FILTER (WHERE "set" = 'parking') AS n_parking,
    count(DISTINCT lot_no) FILTER (WHERE "set" = 'pantry') AS n_pantry
  FROM sellable GROUP BY ALL
), j AS (
  SELECT sc.construction_object_id, sc.stage,
         coalesce(flat, 0) AS flat, coalesce(summer, 0) AS summer, coalesce(terr, 0) AS terr,
         coalesce(retail, 0) AS retail, coalesce(retail_below, 0) AS retail_below,
         coalesce(parking, 0) AS parking, coalesce(parking_below, 0) AS parking_below,
         coalesce(pantry, 0) AS pantry, coalesce(pantry_below, 0) AS pantry_below,
         coalesce(n_flat, 0) AS n_flat, coalesce(n_retail, 0) AS n_retail,
         coalesce(n_parking, 0) AS n_parking, coalesce(n_pantry, 0) AS n_pantry
  FROM sc LEFT JOIN g ON g.construction_object_id = sc.construction_object_id AND g.stage = sc.stage
)
SELECT construction_object_id, stage, 1 AS ordinal, 'flats' AS item, flat AS area, 0.0 AS below_ground_area, CAST(n_flat AS BIGINT) AS count FROM j
UNION ALL SELECT construction_object_id, stage, 2, 'summer_no_terraces', summer, 0.0, 0 FROM j
UNION ALL SELECT construction_object_id, stage, 3, 'terraces', terr, 0.0, 0 FROM j
UNION ALL SELECT construction_object_id, stage, 4, 'retail', retail, retail_below, n_retail FROM j
UNION ALL SELECT construction_object_id, stage, 5, 'parking', parking, parking_below, n_parking FROM j
UNION ALL SELECT construction_object_id, stage, 6, 'pantries', pantry, pantry_below, n_pantry FROM j
