-- The size of every dashboard dataset.
SELECT 'latest_forename_rankings' AS dataset, count(*) AS row_count FROM latest_forename_rankings
UNION ALL SELECT 'latest_surname_rankings', count(*) FROM latest_surname_rankings
UNION ALL SELECT 'forenames_per_capita', count(*) FROM forenames_per_capita
UNION ALL SELECT 'surnames_per_capita', count(*) FROM surnames_per_capita
UNION ALL SELECT 'forenames_by_country', count(*) FROM forenames_by_country
UNION ALL SELECT 'year_coverage', count(*) FROM year_coverage
UNION ALL SELECT 'table_row_counts', count(*) FROM table_row_counts
UNION ALL SELECT 'name_diversity', count(*) FROM name_diversity
UNION ALL SELECT 'gender_neutral_names', count(*) FROM gender_neutral_names
UNION ALL SELECT 'cross_country_names', count(*) FROM cross_country_names
UNION ALL SELECT 'country_signature_names', count(*) FROM country_signature_names
UNION ALL SELECT 'biggest_movers', count(*) FROM biggest_movers
UNION ALL SELECT 'letter_distribution', count(*) FROM letter_distribution
UNION ALL SELECT 'source_scorecard', count(*) FROM source_scorecard
UNION ALL SELECT 'rejected_row_summary', count(*) FROM rejected_row_summary
UNION ALL SELECT 'forename_share_history', count(*) FROM forename_share_history
UNION ALL SELECT 'top_name_share', count(*) FROM top_name_share
