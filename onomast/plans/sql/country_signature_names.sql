-- Each forename's latest share against its mean over the countries that have it.
WITH shares AS (
    SELECT *, (pct_of_year_total * 1e4)::BIGINT AS units FROM latest_forename_rankings
), pooled AS (
    SELECT name, gender, sum(units) AS all_units, count(*) AS places FROM shares GROUP BY ALL
)
SELECT name, country, country_code, gender, pct_of_year_total AS local_pct,
    (2 * all_units + places) // (2 * places) / 1e4 AS global_avg_pct,
    (200 * units * places + all_units) // (2 * all_units) / 1e2 AS distinctiveness_ratio
FROM shares JOIN pooled USING (name, gender)
WHERE units >= 100 AND places >= 2
