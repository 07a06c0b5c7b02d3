-- Whether each entry change is valid, and why not.
WITH judged AS (
    SELECT DISTINCT change_id, op, entry_id, CASE
        WHEN op = 'delete' THEN NULL
        WHEN coalesce(length(name), 0) NOT BETWEEN 1 AND 100 THEN 'name_invalid'
        WHEN name_type NOT IN ('forename', 'surname') THEN 'name_type_invalid'
        WHEN gender_code NOT IN ('M', 'F') THEN 'gender_invalid'
        WHEN year NOT BETWEEN 1800 AND 2100 THEN 'year_out_of_range'
        WHEN count < 0 THEN 'count_negative'
    END AS reason
    FROM entry_changes
)
SELECT change_id, op, entry_id, reason IS NULL AS valid, reason FROM judged
