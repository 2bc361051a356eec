-- uses: premise_parts, sellable, lots, scope_sets
WITH bp AS (
  SELECT construction_object_id, stage, "set", sum(CAST(area AS DOUBLE)) AS a FROM sellable GROUP BY ALL
), bl AS (
  SELECT construction_object_id, stage, "set",
         sum(CAST(full_area AS DOUBLE)) AS full_area, sum(CAST(weighted_area AS DOUBLE)) AS weighted_area,
         sum(CAST(indoor_area AS DOUBLE)) AS indoor_area, sum(CAST(summer_area AS DOUBLE)) AS summer_area,
         sum(CAST(living_area AS DOUBLE)) AS living_area
  FROM lots GROUP BY ALL
)
SELECT k.construction_object_id, k.stage, k."set",
       CAST(coalesce(bp.a, 0) AS DOUBLE) AS parts_area,
       CAST(coalesce(bl.full_area, 0) AS DOUBLE) AS full_area,
       CAST(coalesce(bl.weighted_area, 0) AS DOUBLE) AS weighted_area,
       CAST(coalesce(bl.indoor_area, 0) AS DOUBLE) AS indoor_area,
       CAST(coalesce(bl.summer_area, 0) AS DOUBLE) AS summer_area,
       CAST(coalesce(bl.living_area, 0) AS DOUBLE) AS living_area
FROM scope_sets k
LEFT JOIN bp ON bp.construction_object_id = k.construction_object_id AND bp.stage = k.stage AND bp."set" = k."set"
LEFT JOIN bl ON bl.construction_object_id = k.construction_object_id AND bl.stage = k.stage AND bl."set" = k."set"
