-- The age of each source's newest row.
SELECT source_id, max(loaded_at) AS max_loaded_at,
    (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(loaded_at))) / 3.6e9 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 72 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM source_manifest LEFT JOIN raw_rows USING (source_id)
GROUP BY source_id
