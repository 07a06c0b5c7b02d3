-- Shares of births, for countries with more than one year.
SELECT name, country, country_code, gender, year, count, pct_of_year_total
FROM labelled_forenames
WHERE country_years > 1
