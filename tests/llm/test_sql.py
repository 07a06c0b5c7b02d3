import duckdb
import pytest

from onomast.llm import queries, sql
from tests.llm.made_up import to_multiset


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.url_verdicts]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(sql, query.__name__.upper()))
        assert result_df.columns == expected.columns and to_multiset(
            result_df.collect()
        ) == to_multiset(expected.fetchall())
