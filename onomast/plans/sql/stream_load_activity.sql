-- Files, rows and bytes per source and UTC day, once all log rows have arrived.
SELECT source_id, make_timestamp(epoch_us(started_at))::DATE AS day,
    count(*) FILTER (status = 'success') AS success_files,
    count(*) FILTER (status = 'failed') AS failed_files,
    count(*) FILTER (status = 'rejected') AS rejected_files,
    coalesce(sum(row_count) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
    coalesce(sum(file_size_bytes) FILTER (status = 'success'), 0)::BIGINT AS bytes_loaded
FROM file_log
GROUP BY ALL
