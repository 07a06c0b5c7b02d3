"""DataFrame transformations: staging, facts, data quality checks, analytics and lookups."""
