-- Whether each source may publish.
SELECT source_id, count(*) FILTER (tier = 'done') AS passed, count(*) FILTER (tier = 'rejected') AS failed,
    CASE WHEN passed = 0 THEN 1 WHEN failed = 0 THEN 0 ELSE 2 END AS code, passed > 0 AS may_publish
FROM source_manifest LEFT JOIN file_quality_gate USING (source_id)
GROUP BY source_id
