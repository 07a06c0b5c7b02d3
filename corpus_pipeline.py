"""Corpus pipeline from raw documents to token files: quality filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a Spark session, the previous stage's output, and the data directory.
All stages but the last preserve the input schema; source mixing emits one row per sampled copy of a document.
Every stage processes long texts without truncation, accepts extra columns with any name, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from onomast.llm import decontamination, mixing, quality, queries, simhash
from onomast.session import materialize_result


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or very short text.

    Rows are evaluated independently, so duplicates are all kept or all dropped. Nulls in other columns are ignored.
    """
    return quality.drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each group of exact and near duplicates.

    Null ids sort last, and ties are broken by a row hash. Null, empty and blank texts count as duplicates of
    each other, and identical rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the benchmark table in `sf_dir` by 5% or more.

    Only the text is compared, so duplicates are all kept or all dropped. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target word share, and shuffle them into shards.

    Each partition, and therefore each output file, is one shard. A null source is treated as a regular source, null
    and empty texts are never sampled, and each duplicate row counts as a separate document regardless of its id.
    """
    return mixing.mix_documents(docs, queries.MIX_CONFIG)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write each shard of the mixed corpus to a token file, preserving its shuffled order.

    Returns each row's position, length and checksum as read back from the files, including duplicates and null ids.
    A null or empty text is encoded as just the end-of-document token.
    """
    return queries.token_digests(docs, out, keep_order=True)


STAGES = [
    ("quality_rules", keep_good),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing token files to `out` (default: shared scratch space).

    Intermediate results are materialized as Parquet between stages and cleaned up when the run ends.
    """

    def run_stages() -> DataFrame:
        docs = queries.read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return write_tokens(spark, docs, sf_dir, out)

    return materialize_result(spark, run_stages)
