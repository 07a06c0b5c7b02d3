-- Both ranking tables.
SELECT 'forename' AS kind, * FROM forename_rankings
UNION ALL BY NAME
SELECT 'surname' AS kind, * FROM surname_rankings
