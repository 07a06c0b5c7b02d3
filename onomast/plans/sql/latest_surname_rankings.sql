-- The surname ranking of each country's latest year.
SELECT name, country, country_code, year, count, rank, pct_of_year_total, count_per_m
FROM labelled_surnames
WHERE year = country_latest
