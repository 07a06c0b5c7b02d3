-- The bars of the two top-ten charts.
(
    SELECT 'forename' AS kind, name, gender, sum(pct_of_year_total) AS pct
    FROM latest_forename_rankings
    WHERE country_code = 'XA' AND rank BETWEEN 1 AND 10
    GROUP BY name, gender ORDER BY pct DESC, sum(count) DESC, name, gender LIMIT 50
) UNION ALL (
    SELECT 'surname', name, NULL, sum(pct_of_year_total) AS pct
    FROM latest_surname_rankings
    WHERE country_code = 'XA' AND rank BETWEEN 2 AND 11
    GROUP BY name ORDER BY pct DESC, sum(count) DESC, name LIMIT 50
)
