-- The points of the five trend charts.
SELECT 'diversity' AS chart, country, year, unique_names_per_m AS value FROM name_diversity WHERE gender = 'Female'
UNION ALL
SELECT 'top10_concentration', country, year, top10_concentration_pct FROM name_diversity WHERE gender = 'Female'
UNION ALL
SELECT 'male_name', country, year, pct_of_year_total
FROM forename_share_history WHERE name = 'Tavrund' AND gender = 'Male'
UNION ALL
SELECT 'female_name', country, year, pct_of_year_total
FROM forename_share_history WHERE name = 'Orlessa' AND gender = 'Female'
UNION ALL
SELECT 'top_name', country, year, round(avg(top_name_pct), 4) FROM top_name_share WHERE gender = 'Female' GROUP BY ALL
