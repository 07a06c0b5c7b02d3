-- The fifty most popular forenames among those seen in every country.
SELECT name, gender,
    (2 * sum((pct_of_year_total * 1e4)::BIGINT) + count(*)) // (2 * count(*)) / 1e4 AS avg_pct_of_births
FROM labelled_forenames
GROUP BY name, gender
HAVING count(DISTINCT country_id) = (SELECT count(*) FROM countries)
ORDER BY avg_pct_of_births DESC, name, gender
LIMIT 50
