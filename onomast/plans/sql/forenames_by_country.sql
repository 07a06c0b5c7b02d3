-- The volume of forename data per country and gender.
SELECT country, gender, count(*) AS row_count, count(DISTINCT name) AS unique_names,
    sum(count)::BIGINT AS total_births, (200000000 * sum(count) + people) // (2 * people) / 1e2 AS total_births_per_m
FROM labelled_forenames
GROUP BY country, gender, people
