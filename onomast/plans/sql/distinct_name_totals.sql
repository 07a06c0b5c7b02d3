-- The number of different forenames and surnames.
SELECT 'forename' AS kind, count(DISTINCT name) AS distinct_names FROM forename_facts
UNION ALL
SELECT 'surname', count(DISTINCT name) FROM surname_facts
