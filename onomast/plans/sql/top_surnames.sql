-- The first page of all surnames, by rank.
SELECT (row_number() OVER (ORDER BY rank, count DESC, name, country, year))::INTEGER AS position,
    name, country AS country_name, year, count, rank,
    nullif(pct_of_year_total, 0) AS pct_of_year_total, count(*) OVER () AS total
FROM labelled_surnames
QUALIFY position <= 10
