-- The bars of the two volume charts.
SELECT 'forename_facts' AS chart, country AS bar, gender AS series, row_count AS value FROM forenames_by_country
UNION ALL
SELECT 'raw_rows', source, NULL, row_count FROM table_row_counts WHERE layer = 'raw'
