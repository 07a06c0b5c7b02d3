-- Raw forename rows that break a rule.
SELECT source_id, name, sex, count, rank, year, file_log_id, rejection_reason
FROM judged_forenames
WHERE rejection_reason IS NOT NULL
