-- The second page of one year's forenames, by rank.
SELECT (row_number() OVER (ORDER BY rank, count DESC, name, gender_code, country, year))::INTEGER AS position,
    name, gender_code, country AS country_name, year, count, rank,
    nullif(pct_of_year_total, 0) AS pct_of_year_total, count(*) OVER () AS total
FROM labelled_forenames
WHERE 'XB' IN (country_code, subdivision_code) AND year = 2023
QUALIFY position BETWEEN 11 AND 20
