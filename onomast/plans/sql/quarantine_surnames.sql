-- Raw surname rows that break a rule.
SELECT source_id, name, count, rank, year, origin, file_log_id, rejection_reason
FROM judged_surnames
WHERE rejection_reason IS NOT NULL
