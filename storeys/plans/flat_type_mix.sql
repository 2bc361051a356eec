-- uses: premise_parts, sellable
SELECT construction_object_id, stage, 'flat_type' AS basis, flat_type AS type, count(DISTINCT lot_no) AS flats
FROM sellable WHERE "set" = 'flat' AND flat_type IS NOT NULL GROUP BY ALL
UNION ALL
SELECT construction_object_id, stage, 'sales_type' AS basis, sales_type AS type, count(DISTINCT lot_no) AS flats
FROM sellable WHERE "set" = 'flat' AND sales_type IS NOT NULL GROUP BY ALL
