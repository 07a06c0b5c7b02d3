-- Each source's size and load history.
WITH marked AS (
    SELECT *, max(started_at) FILTER (status = 'success') OVER (PARTITION BY source_id) AS last_success FROM file_log
)
SELECT m.source_id, (SELECT count(*) FROM raw_rows r WHERE r.source_id = m.source_id) AS row_count,
    count(*) FILTER (status = 'success') AS ingest_success_count,
    count(*) FILTER (status = 'failed') AS ingest_fail_count,
    max(started_at) AS last_run_at,
    coalesce(sum(l.row_count) FILTER (status = 'success' AND started_at = last_success), 0)::BIGINT AS last_success_rows
FROM source_manifest m LEFT JOIN marked l USING (source_id)
GROUP BY m.source_id
