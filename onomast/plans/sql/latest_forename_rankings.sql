-- The forename ranking of each country and gender's latest year.
SELECT name, country, country_code, gender, year, count, rank, pct_of_year_total, count_per_m
FROM labelled_forenames
WHERE year = series_latest
