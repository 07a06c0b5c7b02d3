-- The count per surname, country and year.
SELECT name, country_id, year, sum(count)::BIGINT AS count FROM conform_surnames GROUP BY ALL
