-- The number of rows that break each business rule.
SELECT rule, count(name) AS failures, count(name) = 0 AS passed
FROM (
    VALUES ('min_year_enforced'), ('no_future_years'), ('positive_counts'), ('valid_gender_codes'),
        ('valid_year_range'), ('surname_positive_counts')
) rules(rule)
LEFT JOIN business_rule_offenders USING (rule)
GROUP BY rule
