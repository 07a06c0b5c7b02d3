-- Raw surname rows of known sources, with their numbers and the first rule they break.
SELECT r.*, m.staging, m.iso_alpha2, m.subdivision_code,
    if(m.staging = 'wiki', regexp_replace(trim(name, ' '), '[\s\v]*\([^)]*\)[\s\v]*$', ''), name) AS bare_name,
    if(regexp_full_match(count, ' *[+-]?[0-9]+ *'), try_cast(trim(count) AS INTEGER), NULL) AS count_value,
    if(regexp_full_match(rank, ' *[+-]?[0-9]+ *'), try_cast(trim(rank) AS INTEGER), NULL) AS rank_value,
    if(regexp_full_match(year, ' *[+-]?[0-9]+ *'), try_cast(trim(year) AS INTEGER), NULL) AS year_value,
    CASE
    WHEN name IS NULL THEN 'name_null'
    WHEN m.staging IN ('census', 'summed', 'register') THEN CASE
        WHEN count IS NULL THEN 'count_null'
        WHEN year IS NULL THEN 'year_null'
        WHEN m.staging <> 'register' AND NOT regexp_full_match(trim(name, ' '), '[\p{L}''. -]+')
            THEN 'name_invalid_chars'
        WHEN m.staging = 'census' AND count_value < 1 THEN 'count_not_positive'
        WHEN coalesce(year_value, 0) NOT BETWEEN 1 AND 9999 THEN 'year_invalid_format'
        WHEN count_value IS NULL THEN 'count_invalid_format'
    END
    WHEN m.staging = 'rank_only' THEN CASE
        WHEN year IS NULL THEN 'year_null'
        WHEN trim(name, ' ') = '' THEN 'name_empty'
        WHEN trim(year, ' ') = '' THEN 'year_empty'
        WHEN NOT regexp_full_match(trim(name, ' '), '[\p{L}''. -]+') THEN 'name_invalid_chars'
        WHEN NOT regexp_full_match(year, '[0-9]{4}') OR year = '0000' THEN 'year_invalid_format'
        WHEN trim(rank, ' ') <> '' AND rank_value IS NULL THEN 'count_invalid_format'
    END
    WHEN m.staging = 'presence' THEN CASE
        WHEN trim(name, ' ') = '' THEN 'name_empty'
        WHEN NOT regexp_full_match(trim(name, ' '), '[\p{L}'' -]+') THEN 'name_invalid_chars'
    END
    WHEN NOT regexp_full_match(trim(bare_name, ' '), '[\p{L}'' -]+') THEN 'name_invalid_chars'
    WHEN trim(count, ' ') <> '' AND count_value IS NULL THEN 'count_invalid_format'
    END AS rejection_reason
FROM raw_surnames r JOIN source_manifest m USING (source_id)
WHERE m.staging IN ('census', 'summed', 'register', 'rank_only', 'presence', 'wiki')
