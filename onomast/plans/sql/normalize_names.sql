-- Every raw spelling with its standard form and its number of rows.
SELECT s.raw_name, s.name, count(*) AS row_count
FROM raw_rows r JOIN standard_spellings s ON s.raw_name = r.name
GROUP BY ALL
