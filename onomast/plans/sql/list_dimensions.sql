-- Countries by name and genders by code.
SELECT 'country' AS dimension, country_id AS id, (row_number() OVER (ORDER BY name))::INTEGER AS position,
    iso_alpha2 AS code, name AS label, iso_alpha3, subdivision_code
FROM countries
UNION ALL
SELECT 'gender', gender_id, (row_number() OVER (ORDER BY code))::INTEGER, code, label, NULL, NULL FROM genders
