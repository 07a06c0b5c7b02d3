-- The numbered facts that match each surname request.
SELECT request_id, if(name IS NULL, 0, row_number() OVER answer)::INTEGER AS position, country, year, name, count
FROM (SELECT * FROM name_requests WHERE endpoint = 'surname')
LEFT JOIN labelled_surnames ON name ILIKE search_text ESCAPE '\'
WINDOW answer AS (PARTITION BY request_id ORDER BY country, year, name)
