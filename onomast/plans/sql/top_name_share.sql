-- Each year's leading forenames, for countries with more than one year.
SELECT name AS top_name, country, country_code, gender, year, pct_of_year_total AS top_name_pct
FROM labelled_forenames
WHERE country_years > 1 AND rank = 1
