"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import DOCUMENT_SCHEMA, make_edge_case_documents

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "identity row size shard slot slice lane before kept quality votes n_words fingerprint component_id first found"
    " contaminated matches start end spans target taken block part score means host path rule verdict match count key"
    " tree rank digest leaf root proof id claimed links groups a b node set_key shared signatures n_shingles origin"
).split()


@pytest.fixture
def clashing():
    """Return a function that adds columns whose names collide with the operators' own, including one map column."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("given")) | {
        "row": F.create_map(F.lit(1), F.lit(2))
    }
    return lambda df: df.withColumns(extra_columns)


@pytest.fixture
def odd_docs(spark, clashing):
    return clashing(
        spark.createDataFrame(make_edge_case_documents(), DOCUMENT_SCHEMA).coalesce(3)
    )


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA).coalesce(1)


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
