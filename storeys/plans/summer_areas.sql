-- uses: premise_parts, sellable
SELECT construction_object_id, stage, name, CAST(sum(CAST(area AS DOUBLE)) AS DOUBLE) AS area
FROM sellable WHERE "set" = 'flat' AND name IN ('Балкон', 'Лоджия', 'Лоджия (холодная)', 'Терраса на земле', 'Терраса')
GROUP BY ALL
