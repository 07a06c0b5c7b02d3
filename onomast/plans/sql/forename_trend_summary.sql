-- Each forename's first, last and peak year, and its trend.
WITH aged AS (
    SELECT *, max(year) OVER () - year AS age FROM labelled_forenames
), lives AS (
    SELECT name, country, country_code, gender,
        first(year ORDER BY count DESC, year DESC) AS peak_year,
        max(count) AS peak_count, max(count_per_m) AS peak_count_per_m,
        min(year) AS first_year, max(year) AS last_year,
        sum(if(age <= 4, count, 0)) AS recent, sum(if(age BETWEEN 5 AND 9, count, 0)) AS previous
    FROM aged
    GROUP BY ALL
)
SELECT * EXCLUDE (recent, previous), CASE
    WHEN 10 * recent > 11 * previous THEN 'rising'
    WHEN 10 * recent < 9 * previous THEN 'falling'
    ELSE 'stable'
END AS trend_direction
FROM lives
