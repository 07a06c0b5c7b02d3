-- Both staged tables stacked.
SELECT 'stage_forenames' AS model, * RENAME (birth_count AS count) FROM stage_forenames
UNION ALL BY NAME
SELECT 'stage_surnames' AS model, * FROM stage_surnames
