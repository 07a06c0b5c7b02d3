-- Each file's share of rejected rows, once all have arrived.
WITH events AS (
    SELECT source_id, file_log_id, false AS bad FROM raw_rows
    UNION ALL
    SELECT source_id, file_log_id, true FROM all_rejected_rows
)
SELECT source_id, file_log_id, count(*) FILTER (NOT bad) AS seen, count(*) FILTER (bad) AS rejected,
    100 * rejected / seen AS pct, 100 * rejected > coalesce(max_rejected_pct, 5) * seen AS over_limit
FROM events JOIN source_manifest USING (source_id)
GROUP BY source_id, file_log_id, max_rejected_pct
