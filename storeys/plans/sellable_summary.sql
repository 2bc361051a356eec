-- uses: premise_parts, sellable, scope_sets
WITH g AS (
  SELECT construction_object_id, stage, "set", count(DISTINCT lot_no) AS lots,
         sum(CAST(area AS DOUBLE)) AS a
  FROM sellable GROUP BY ALL
)
SELECT k.construction_object_id, k.stage, k."set", CAST(coalesce(g.lots, 0) AS BIGINT) AS lots,
       CAST(coalesce(g.a, 0) AS DOUBLE) AS area
FROM scope_sets k
LEFT JOIN g ON g.construction_object_id = k.construction_object_id AND g.stage = k.stage AND g."set" = k."set"
