-- The size of every raw source and of both fact tables.
SELECT 'raw' AS layer, m.source_id AS source, count(r.source_id) AS row_count
FROM source_manifest m LEFT JOIN raw_rows r USING (source_id)
GROUP BY m.source_id
UNION ALL SELECT 'fact', 'forenames', count(*) FROM forename_facts
UNION ALL SELECT 'fact', 'surnames', count(*) FROM surname_facts
