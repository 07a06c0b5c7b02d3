-- Births and distinct names for every subset of country, gender and year.
SELECT country, gender, year, sum(count)::BIGINT AS total_births, count(DISTINCT name) AS unique_names
FROM labelled_forenames
GROUP BY CUBE (country, gender, year)
HAVING count(*) > 0
