-- Where each source's raw rows went.
WITH published AS (
    SELECT source_id, name, year FROM conform_forenames UNION SELECT source_id, name, year FROM conform_surnames
), events AS (
    SELECT source_id, 'raw' AS fate FROM raw_rows
    UNION ALL SELECT source_id, if(rejection_reason IS NULL, 'accepted', 'rejected') FROM judged_forenames
    UNION ALL SELECT source_id, if(rejection_reason IS NULL, 'accepted', 'rejected') FROM judged_surnames
    UNION ALL SELECT source_id, 'staged' FROM staged_rows
    UNION ALL SELECT source_id, CASE
        WHEN coalesce(count, 0) < 1 THEN 'count'
        WHEN model = 'stage_forenames' AND year < 1975 THEN 'year'
        WHEN p.source_id IS NULL THEN 'unmatched'
        ELSE 'published'
    END
    FROM staged_rows LEFT JOIN published p USING (source_id, name, year)
)
SELECT source_id, count(*) FILTER (fate = 'raw') AS raw_rows, count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'accepted') - count(*) FILTER (fate = 'staged') AS merged_rows,
    count(*) FILTER (fate = 'count') AS dropped_count, count(*) FILTER (fate = 'year') AS dropped_year,
    count(*) FILTER (fate = 'unmatched') AS dropped_unmatched, count(*) FILTER (fate = 'published') AS published_rows
FROM source_manifest LEFT JOIN events USING (source_id)
GROUP BY source_id
