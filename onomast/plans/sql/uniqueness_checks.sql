-- Natural keys that occur more than once.
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'raw_forenames' AS model, source_id AS scope, name, sex AS gender, year FROM raw_forenames
    UNION ALL
    SELECT 'raw_surnames', source_id, name, NULL, year FROM raw_surnames
    UNION ALL
    SELECT model, coalesce(country_subdivision, iso_alpha2), name, gender_code, year::VARCHAR FROM staged_rows
)
GROUP BY model, scope, name, gender, year
HAVING count(*) > 1
