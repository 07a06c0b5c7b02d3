-- Surname facts with their rate per million.
SELECT name, country, country_code, year, count, count_per_m FROM labelled_surnames
