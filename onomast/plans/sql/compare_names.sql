-- The numbered facts that match each item of each compare request.
WITH asked AS (
    SELECT request_id, search_text, coalesce(country_code, 'XA') AS code FROM name_requests WHERE endpoint = 'compare'
), resolved AS (
    SELECT request_id, string_split(search_text, ',') AS pieces,
        CASE count(country_id) WHEN 0 THEN 'unknown_country' WHEN 1 THEN 'ok' ELSE 'ambiguous_country' END AS status,
        if(count(country_id) = 1, min(name), code) AS country
    FROM asked LEFT JOIN countries ON code IN (iso_alpha2, subdivision_code)
    GROUP BY request_id, search_text, code
), items AS (
    SELECT request_id, status, country, generate_subscripts(pieces, 1)::INTEGER AS item_no,
        regexp_replace(unnest(pieces), '^[\s\v\p{Z}\x85]+|[\s\v\p{Z}\x85]+$', '', 'g') AS item
    FROM resolved
)
SELECT request_id, item_no, if(name IS NULL, 0, row_number() OVER answer)::INTEGER AS point_no,
    item, status, i.country, year, count
FROM items i LEFT JOIN labelled_forenames f ON status = 'ok' AND f.country = i.country AND name ILIKE item ESCAPE '\'
WINDOW answer AS (PARTITION BY request_id, item_no ORDER BY year, gender_code, name)
