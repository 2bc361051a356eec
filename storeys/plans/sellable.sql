-- uses: premise_parts
-- Sellable rows: every premise_parts column plus the set.
SELECT 'flat' AS "set", * FROM premise_parts WHERE destination = 'Жилье' AND sales_type IS DISTINCT FROM 'МОП'
UNION ALL
SELECT 'retail' AS "set", * FROM premise_parts WHERE destination = 'Ритейл' AND sales_type IS DISTINCT FROM 'МОП'
UNION ALL
SELECT 'pantry' AS "set", * FROM premise_parts WHERE destination = 'Кладовки' AND sales_type IS DISTINCT FROM 'МОП'
UNION ALL
SELECT 'parking' AS "set", * FROM premise_parts WHERE kind = 'Машино-место'
