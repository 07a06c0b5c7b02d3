-- Names, births and the share of the top ten per country, gender and year.
WITH years AS (
    SELECT country, country_code, gender, year, people,
        count(*)::HUGEINT AS spellings, sum(count) AS births, sum(count) FILTER (rank <= 10) AS top_births
    FROM labelled_forenames
    GROUP BY ALL
)
SELECT country, country_code, gender, year,
    spellings::BIGINT AS unique_names, (200000000 * spellings + people) // (2 * people) / 1e2 AS unique_names_per_m,
    births::BIGINT AS total_births, (200000000 * births + people) // (2 * people) / 1e2 AS total_births_per_m,
    (20000 * top_births + births) // (2 * births) / 1e2 AS top10_concentration_pct
FROM years
