-- Raw forename rows of known sources, with their numbers and the first rule they break.
SELECT r.*, m.staging, m.iso_alpha2, m.subdivision_code,
    if(regexp_full_match(count, ' *[+-]?[0-9]+ *'), try_cast(trim(count) AS INTEGER), NULL) AS count_value,
    if(regexp_full_match(year, ' *[+-]?[0-9]+ *'), try_cast(trim(year) AS INTEGER), NULL) AS year_value,
    CASE m.staging
    WHEN 'counted' THEN CASE
        WHEN name IS NULL THEN 'name_null'
        WHEN sex IS NULL THEN 'sex_null'
        WHEN count IS NULL THEN 'count_null'
        WHEN year IS NULL THEN 'year_null'
        WHEN NOT regexp_full_match(trim(name, ' '), '[\p{L}''. -]+') THEN 'name_invalid_chars'
        WHEN upper(trim(sex, ' ')) NOT IN ('M', 'F') THEN 'sex_invalid'
        WHEN coalesce(year_value, 0) NOT BETWEEN 1 AND 9999 THEN 'year_invalid_format'
        WHEN count_value IS NULL THEN 'count_invalid_format'
    END
    ELSE CASE
        WHEN name IS NULL THEN 'name_null'
        WHEN sex IS NULL THEN 'sex_null'
        WHEN year IS NULL THEN 'year_null'
        WHEN trim(name, ' ') = '' THEN 'name_empty'
        WHEN trim(year, ' ') = '' THEN 'year_empty'
        WHEN NOT regexp_full_match(trim(name, ' '), '[\p{L}''. -]+') THEN 'name_invalid_chars'
        WHEN upper(trim(sex, ' ')) NOT IN ('M', 'F') THEN 'sex_invalid'
        WHEN NOT regexp_full_match(year, '[0-9]{4}') OR year = '0000' THEN 'year_invalid_format'
        WHEN trim(count, ' ') <> '' AND (count_value IS NULL OR NOT regexp_full_match(count, ' *[0-9]+ *'))
            THEN 'count_invalid_format'
    END
    END AS rejection_reason
FROM raw_forenames r JOIN source_manifest m USING (source_id)
WHERE m.staging IN ('counted', 'suppressed')
