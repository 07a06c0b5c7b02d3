-- Births per forename, gender, country and year.
SELECT name, gender_id, country_id, year, sum(count)::BIGINT AS count FROM conform_forenames GROUP BY ALL
