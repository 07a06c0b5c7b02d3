-- The twenty largest rank changes between consecutive years.
SELECT a.name, a.country, a.country_code, a.gender, a.year, a.rank AS current_rank, b.rank AS prev_rank,
    b.rank - a.rank AS rank_change, abs(b.rank - a.rank) AS abs_rank_change, a.count, a.count_per_m
FROM labelled_forenames a
JOIN forename_rankings b
    ON a.name = b.name AND a.gender_id = b.gender_id AND a.country_id = b.country_id AND a.year = b.year + 1
ORDER BY abs_rank_change DESC, a.count DESC, a.name, a.gender, a.country, a.year
LIMIT 20
