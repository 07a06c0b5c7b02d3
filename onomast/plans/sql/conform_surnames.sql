-- Staged surnames that are published, with their country id.
SELECT s.source_id, s.name, c.country_id, s.year, s.count
FROM stage_surnames s
JOIN countries c ON c.subdivision_code = s.country_subdivision
    OR (c.subdivision_code IS NULL AND s.country_subdivision IS NULL AND c.iso_alpha2 = s.iso_alpha2)
WHERE s.count > 0
