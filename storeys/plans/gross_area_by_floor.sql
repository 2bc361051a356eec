-- uses: premise_parts
SELECT construction_object_id, stage, section, floor,
       CAST(coalesce(sum(CAST(area AS DOUBLE)), 0) AS DOUBLE) AS gross_area
FROM premise_parts
WHERE destination = 'ГНС' AND section IS NOT NULL AND floor IS NOT NULL
GROUP BY ALL
