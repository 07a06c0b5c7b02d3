-- Both raw tables stacked.
SELECT * FROM raw_forenames
UNION ALL BY NAME
SELECT * FROM raw_surnames
