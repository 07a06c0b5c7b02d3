-- The first fifty leading surnames, country by country.
SELECT (row_number() OVER (ORDER BY country, rank, count DESC, name, year))::INTEGER AS position,
    name, country, year, count, rank
FROM labelled_surnames
WHERE rank <= 10
QUALIFY position <= 50
