-- Rejected rows by source, file and reason.
SELECT r.source_id, coalesce(l.filename, 'unknown') AS filename, rejection_reason, count(*) AS rejected_count
FROM all_rejected_rows r LEFT JOIN file_log l ON l.id = r.file_log_id
GROUP BY ALL
