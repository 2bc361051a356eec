-- uses: premise_parts, sellable
SELECT construction_object_id, stage, lot_no, count(DISTINCT floor) AS floors
FROM sellable WHERE "set" = 'flat' AND lot_no IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT floor) > 1
