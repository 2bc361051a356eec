-- uses: premise_parts
-- Every scope of the parts table with every sellable set.
SELECT s.construction_object_id, s.stage, x."set"
FROM (SELECT DISTINCT construction_object_id, stage FROM premise_parts) s
CROSS JOIN (SELECT unnest(['flat', 'retail', 'pantry', 'parking']) AS "set") x
