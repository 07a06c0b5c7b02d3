-- One forename's facts in one country.
SELECT country, year, gender, count FROM labelled_forenames WHERE name = 'Orlessa' AND country_code = 'XA'
