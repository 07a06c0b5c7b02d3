-- Alerts for empty sources and for a subdivision without surnames.
SELECT 'raw_table_empty' AS rule, source_id AS subject FROM source_manifest ANTI JOIN raw_rows USING (source_id)
UNION ALL
SELECT 'surnames_missing', 'XB-NES'
WHERE NOT EXISTS (SELECT 1 FROM labelled_surnames WHERE subdivision_code = 'XB-NES')
