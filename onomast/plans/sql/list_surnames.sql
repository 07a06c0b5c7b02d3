-- The first page of a search for surnames of one year, by name.
SELECT (row_number() OVER (ORDER BY name, count DESC, country, year))::INTEGER AS position,
    name, country AS country_name, year, count, count(*) OVER () AS total
FROM labelled_surnames
WHERE 'XB' IN (country_code, subdivision_code) AND year = 2014 AND lower(name) LIKE '%on%'
QUALIFY position <= 20
