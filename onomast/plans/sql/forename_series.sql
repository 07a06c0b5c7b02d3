-- The numbered facts that match each forename request.
SELECT request_id,
    if(f.name IS NULL, 0, row_number() OVER answer)::INTEGER AS position, country, year, f.gender_code, f.name, count
FROM (SELECT * FROM name_requests WHERE endpoint = 'forename') r
LEFT JOIN labelled_forenames f
    ON f.name ILIKE search_text ESCAPE '\' AND coalesce(r.gender_code, f.gender_code) = f.gender_code
WINDOW answer AS (PARTITION BY request_id ORDER BY country, year, f.gender_code, f.name)
