-- The standard form of every raw name, also without a bracketed suffix.
WITH spellings AS (
    SELECT name AS raw_name FROM raw_rows WHERE name IS NOT NULL
    UNION
    SELECT regexp_replace(trim(name, ' '), '[\s\v]*\([^)]*\)[\s\v]*$', '') FROM raw_surnames WHERE name IS NOT NULL
), dotted AS (
    SELECT raw_name, trim(raw_name, ' ') AS trimmed,
        if(regexp_full_match(trimmed, '[A-Za-z]( [A-Za-z])+'), replace(trimmed, ' ', '.') || '.', trimmed) AS spelled
    FROM spellings
)
SELECT raw_name, coalesce(array_to_string(list_transform(
    regexp_extract_all(spelled, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
    lambda run: if(regexp_matches(run, '[\p{L}\p{Nd}]'), upper(run[1]) || lower(run[2:]), run)
), ''), '') AS name
FROM dotted
