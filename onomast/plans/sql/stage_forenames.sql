-- Accepted forename rows, with the largest count per source and key.
SELECT source_id, s.name, upper(trim(sex)) AS gender_code, year_value AS year,
    max(coalesce(nullif(count_value, 0), if(staging = 'suppressed', 1, NULL)))::BIGINT AS birth_count,
    iso_alpha2, subdivision_code AS country_subdivision
FROM judged_forenames j JOIN standard_spellings s ON s.raw_name = j.name
WHERE rejection_reason IS NULL
GROUP BY ALL
