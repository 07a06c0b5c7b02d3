-- Each surname's first, last and peak year.
SELECT name, country, country_code, first(year ORDER BY count DESC, year DESC) AS peak_year,
    max(count) AS peak_count, max(count_per_m) AS peak_count_per_m,
    min(year) AS first_year, max(year) AS last_year, 'stable' AS trend_direction
FROM labelled_surnames
GROUP BY ALL
