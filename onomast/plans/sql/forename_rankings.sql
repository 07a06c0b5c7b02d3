-- Rank and share of each forename fact. (2a + b) // 2b is a / b rounded half up.
SELECT *, (rank() OVER (peers ORDER BY count DESC))::INTEGER AS rank,
    (2000000::HUGEINT * count + sum(count) OVER peers) // (2 * sum(count) OVER peers) / 1e4 AS pct_of_year_total
FROM forename_facts
WINDOW peers AS (PARTITION BY country_id, gender_id, year)
