-- The failures of every column test that applies to a source.
WITH applicable AS (
    SELECT source_id, unnest(
        ['raw_name_not_null', 'raw_loaded_at_not_null', 'name_not_null', 'name_not_empty']
        || ['count_not_null', 'count_at_least_1', 'year_not_null']
        || if(kind = 'forename', ['gender_not_null', 'gender_accepted'], [])
        || if(reader = 'yearly_text', ['year_in_range'], [])
    ) AS check_name
    FROM source_manifest
), offences AS (
    SELECT source_id, 1 AS offence, unnest([
        if(name IS NULL, 'raw_name_not_null', NULL), if(loaded_at IS NULL, 'raw_loaded_at_not_null', NULL)
    ]) AS check_name
    FROM raw_rows
    UNION ALL
    SELECT source_id, 1, unnest([
        if(name IS NULL, 'name_not_null', NULL),
        if(name = '', 'name_not_empty', NULL),
        if(count IS NULL, 'count_not_null', NULL),
        if(count < 1, 'count_at_least_1', NULL),
        if(year IS NULL, 'year_not_null', NULL),
        if(gender_code IS NULL, 'gender_not_null', NULL),
        if(gender_code <> versions[1].sex OR gender_code NOT IN ('M', 'F'), 'gender_accepted', NULL),
        if(year NOT BETWEEN 1880 AND 2030, 'year_in_range', NULL)
    ])
    FROM staged_rows JOIN source_manifest USING (source_id)
)
SELECT source_id, check_name, if(check_name = 'raw_name_not_null', 'warn', 'error') AS severity,
    count(offence) AS failures
FROM applicable LEFT JOIN offences USING (source_id, check_name)
GROUP BY ALL
