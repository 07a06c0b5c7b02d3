-- Facts per kind, country and year, for countries with more than one year.
SELECT 'forename' AS kind, country, year::VARCHAR AS year, count(*) AS row_count
FROM labelled_forenames WHERE country_years > 1 GROUP BY ALL
UNION ALL
SELECT 'surname', country, year::VARCHAR, count(*) FROM labelled_surnames WHERE country_years > 1 GROUP BY ALL
