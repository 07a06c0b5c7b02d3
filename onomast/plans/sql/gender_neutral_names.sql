-- The hundred most popular names given to both boys and girls.
WITH counted AS (
    SELECT name, country, country_code,
        sum(if(gender_code = 'M', count, 0)) AS boys, sum(if(gender_code = 'F', count, 0)) AS girls,
        sum(sum(count)) OVER (PARTITION BY country) AS births
    FROM labelled_forenames
    WHERE year = country_latest
    GROUP BY name, country, country_code
)
SELECT name, country, country_code, boys::BIGINT AS male_count, girls::BIGINT AS female_count,
    (boys + girls)::BIGINT AS total_count,
    (2000000 * (boys + girls) + births) // (2 * births) / 1e4 AS pct_of_births,
    (20000 * least(boys, girls) + greatest(boys, girls)) // (2 * greatest(boys, girls)) / 1e2 AS balance_pct
FROM counted
WHERE boys >= 10 AND girls >= 10 AND balance_pct >= 20
ORDER BY pct_of_births DESC, total_count DESC, name, country
LIMIT 100
