-- Both quarantines in one list.
SELECT source_id, rejection_reason, name AS raw_name, file_log_id FROM quarantine_forenames
UNION ALL
SELECT source_id, rejection_reason, name, file_log_id FROM quarantine_surnames
