-- The verdict on each file of each source's latest batch.
WITH figures AS (
    SELECT l.id AS file_log_id, l.source_id, l.filename,
        (SELECT count(*) FROM all_rejected_rows r WHERE r.source_id = l.source_id AND r.file_log_id = l.id) AS bad,
        coalesce(l.row_count, 0) AS total, coalesce(m.max_rejected_pct, 5) AS threshold, l.status
    FROM file_log l JOIN source_manifest m USING (source_id)
    WHERE l.filename <> '' AND l.started_at = (SELECT max(started_at) FROM file_log o WHERE o.source_id = l.source_id)
), judged AS (
    SELECT *, if(total = 0, 100 <= threshold, 100 * bad <= threshold * total) AS passes FROM figures
)
SELECT file_log_id, source_id, filename, bad AS rejected, total, if(total = 0, 100, 100 * bad / total) AS pct,
    threshold, if(passes, 'done', 'rejected') AS tier, if(passes, status, 'rejected') AS status,
    CASE WHEN NOT passes THEN if(total = 0, 'No row was loaded: ', '')
        || format('{} of {} rows were rejected; at most {}% may be', bad, total, threshold)
    END AS reason
FROM judged
