-- The rows that break a business rule, once per rule.
WITH listed AS (
    SELECT unnest(if(model = 'stage_surnames', [if(count < 0, 'surname_positive_counts', NULL)], [
        if(year > 2025, 'no_future_years', NULL),
        if(count < 0, 'positive_counts', NULL),
        if(gender_code NOT IN ('M', 'F'), 'valid_gender_codes', NULL),
        if(year NOT BETWEEN 1800 AND 2026, 'valid_year_range', NULL)
    ])) AS rule, source_id, name, gender_code, year, count
    FROM staged_rows
)
SELECT * FROM listed WHERE rule IS NOT NULL
UNION ALL
SELECT 'min_year_enforced', NULL, name, NULL, year, count FROM forename_facts WHERE year < 1975
