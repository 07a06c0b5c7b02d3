-- The second page of a search for girls' names, by count.
SELECT (row_number() OVER (ORDER BY count DESC, name, gender_code, country, year))::INTEGER AS position,
    name, gender_code, country AS country_name, year, count, count(*) OVER () AS total
FROM labelled_forenames
WHERE 'XB' IN (country_code, subdivision_code) AND gender_code = 'F' AND lower(name) LIKE '%l_a%'
QUALIFY position BETWEEN 21 AND 40
