-- uses: premise_parts, sellable
WITH g AS (
  SELECT construction_object_id, stage, "set", lot_no, min(full_area) AS full_area,
         CAST(coalesce(sum(CAST(area AS DOUBLE)), 0) AS DOUBLE) AS parts_area
  FROM sellable WHERE lot_no IS NOT NULL GROUP BY ALL
)
SELECT construction_object_id, stage, "set", lot_no, full_area, parts_area FROM g
WHERE full_area IS NULL
   OR round_even(full_area * 100, 0) / 100 <> round_even(parts_area * 100, 0) / 100
