-- Births by initial in each country's latest year, for all of A to Z.
WITH latest AS (
    SELECT *, translate(upper(strip_accents(name[1])), 'ÆÐĐŁØŒÞ', 'ADDLOOT') AS letter
    FROM labelled_forenames
    WHERE year = country_latest
), totals AS (
    SELECT country, country_code, sum(count) AS births FROM latest GROUP BY ALL
), grid AS (
    SELECT *, chr(unnest(range(65, 91))::INTEGER) AS letter FROM totals
)
SELECT country, grid.country_code, letter AS first_letter, coalesce(sum(count), 0)::BIGINT AS letter_count,
    (20000 * coalesce(sum(count), 0) + births) // (2 * births) / 1e2 AS letter_pct
FROM grid LEFT JOIN latest USING (country, letter)
GROUP BY country, grid.country_code, letter, births
