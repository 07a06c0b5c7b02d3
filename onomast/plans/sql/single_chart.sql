-- The default chart request: births and distinct names by country, gender and year.
SELECT country, gender, year, sum(count)::BIGINT AS total_births, count(DISTINCT name) AS unique_names
FROM forenames_per_capita
GROUP BY ALL
