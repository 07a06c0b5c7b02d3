-- Forename rankings with labels, rates and what is known about their country's years.
SELECT r.*, c.name AS country, c.iso_alpha2 AS country_code, c.subdivision_code,
    nullif(c.population, 0) AS people, g.label AS gender, g.code AS gender_code,
    (200000000::HUGEINT * count + people) // (2 * people) / 1e2 AS count_per_m,
    count(DISTINCT year) OVER (PARTITION BY country_id) AS country_years,
    max(year) OVER (PARTITION BY country_id) AS country_latest,
    max(year) OVER (PARTITION BY country_id, gender_id) AS series_latest
FROM forename_rankings r JOIN countries c USING (country_id) JOIN genders g USING (gender_id)
