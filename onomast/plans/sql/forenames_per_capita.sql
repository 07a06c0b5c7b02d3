-- Forename facts with their rate per million.
SELECT name, country, country_code, gender, year, count, count_per_m FROM labelled_forenames
