-- Accepted surname rows, merged per source and key as each staging demands.
SELECT source_id, s.name, CASE staging WHEN 'presence' THEN 2025 WHEN 'wiki' THEN 2002 ELSE year_value END AS year,
    CASE any_value(staging)
        WHEN 'summed' THEN sum(nullif(count_value, 0))
        WHEN 'rank_only' THEN max(coalesce(nullif(rank_value, 0), 1))
        WHEN 'presence' THEN 1
        WHEN 'wiki' THEN coalesce(max(nullif(count_value, 0)), 1)
        ELSE max(nullif(count_value, 0))
    END::BIGINT AS count,
    iso_alpha2, subdivision_code AS country_subdivision
FROM judged_surnames j JOIN standard_spellings s ON s.raw_name = j.bare_name
WHERE rejection_reason IS NULL
GROUP BY ALL
