-- Staged forenames that are published, with their dimension ids.
SELECT s.source_id, s.name, g.gender_id, c.country_id, s.year, s.birth_count AS count
FROM stage_forenames s
JOIN countries c ON c.subdivision_code = s.country_subdivision
    OR (c.subdivision_code IS NULL AND s.country_subdivision IS NULL AND c.iso_alpha2 = s.iso_alpha2)
JOIN genders g ON g.code = s.gender_code
WHERE s.birth_count > 0 AND s.year >= 1975
