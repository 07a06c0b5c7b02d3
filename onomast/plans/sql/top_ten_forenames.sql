-- The ten best ranks of each country and gender's latest year.
SELECT country, gender, name, year, count, rank, pct_of_year_total FROM latest_forename_rankings WHERE rank <= 10
