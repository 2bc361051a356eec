-- uses: premise_parts, sellable, lots, scope_sets
WITH bp AS (
  SELECT construction_object_id, stage, "set", sum(CAST(area AS DOUBLE)) AS a FROM sellable GROUP BY ALL
), bl AS (
  SELECT construction_object_id, stage, "set", sum(CAST(full_area AS DOUBLE)) AS f FROM lots GROUP BY ALL
)
SELECT k.construction_object_id, k.stage, k."set",
       CAST(coalesce(bp.a, 0) AS DOUBLE) AS by_part, CAST(coalesce(bl.f, 0) AS DOUBLE) AS by_lot
FROM scope_sets k
LEFT JOIN bp ON bp.construction_object_id = k.construction_object_id AND bp.stage = k.stage AND bp."set" = k."set"
LEFT JOIN bl ON bl.construction_object_id = k.construction_object_id AND bl.stage = k.stage AND bl."set" = k."set"
