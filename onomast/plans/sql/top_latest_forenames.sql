-- The ten best-ranked forenames of one country's latest year.
SELECT (row_number() OVER (ORDER BY rank, count DESC, name, gender, country))::INTEGER AS position,
    name, gender, year, count, rank, pct_of_year_total
FROM labelled_forenames
WHERE country_code = 'XA' AND year = (SELECT max(year) FROM labelled_forenames WHERE country_code = 'XA')
QUALIFY position <= 10
