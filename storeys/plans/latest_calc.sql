-- Newest calculation per model version, with the version's calculation count.
SELECT model_version_id, calc_id, created_at, count(*) OVER (PARTITION BY model_version_id) AS calcs
FROM calcs
QUALIFY row_number() OVER (PARTITION BY model_version_id ORDER BY created_at DESC NULLS LAST, calc_id) = 1
