"""Plans for each pipeline layer, from raw rows to rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.functions.names import normalize_name, restore_inner_capital
from onomast.jobs.audit import quarantine_rows
from onomast.operators.facts import conform
from onomast.plans.context import open_read_views, open_write_views
from onomast.tables import FORENAMES, SURNAMES, NameKind
from onomast.views import WarehouseViews


def quarantine_forenames(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Quarantine the raw forename rows that fail validation, each with its first rejection reason."""
    views = open_write_views(spark, data_dir, out)
    return quarantine_rows(views.warehouse, FORENAMES, views.manifest, views.now).drop(
        "loaded_at"
    )


def quarantine_surnames(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Quarantine the raw surname rows that fail validation, each with its first rejection reason."""
    views = open_write_views(spark, data_dir, out)
    return quarantine_rows(views.warehouse, SURNAMES, views.manifest, views.now).drop(
        "loaded_at"
    )


def all_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected rows of all sources, with their source, rejection reason, raw name and file log ID."""
    rejected = open_read_views(spark, data_dir).rejected_rows()
    return rejected.selectExpr(
        "source_id", "rejection_reason", "name AS raw_name", "file_log_id"
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw spelling with its normalized form and row count."""
    names = open_read_views(spark, data_dir).raw_rows().where("name IS NOT NULL")
    spellings = names.groupBy(F.col("name").alias("raw_name")).agg(
        F.count("*").alias("row_count")
    )
    return spellings.select(
        "raw_name", normalize_name(F.col("raw_name")).alias("name"), "row_count"
    )


def fix_name_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged surname, with the inner capital of known Mc and Mac names restored."""
    names = (
        open_read_views(spark, data_dir)
        .staging(SURNAMES)
        .accepted.select("name")
        .distinct()
    )
    fixed = names.withColumn("fixed_name", restore_inner_capital(F.col("name")))
    return fixed.withColumn("changed", F.col("fixed_name") != F.col("name"))


def stage_forenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed and deduplicated rows of all forename sources."""
    return _staged(open_read_views(spark, data_dir), FORENAMES).withColumnRenamed(
        "count", "birth_count"
    )


def stage_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed and deduplicated rows of all surname sources."""
    return _staged(open_read_views(spark, data_dir), SURNAMES)


def conform_forenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's contribution to each forename fact."""
    return _conform_staged(open_read_views(spark, data_dir), FORENAMES)


def conform_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's contribution to each surname fact."""
    return _conform_staged(open_read_views(spark, data_dir), SURNAMES)


def forename_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return births per forename, gender, country and year."""
    return open_read_views(spark, data_dir).facts(FORENAMES)


def surname_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count per surname, country and year."""
    return open_read_views(spark, data_dir).facts(SURNAMES)


def forename_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every forename's rank and share of births within its country, gender and year."""
    return open_read_views(spark, data_dir).rankings(FORENAMES)


def surname_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every surname's rank and share within its country and year."""
    return open_read_views(spark, data_dir).rankings(SURNAMES)


def _staged(views: WarehouseViews, kind: NameKind) -> DataFrame:
    subdivision = F.col("subdivision_code").alias("country_subdivision")
    return views.manifest.attach(views.staging(kind).staged, "iso_alpha2", subdivision)


def _conform_staged(views: WarehouseViews, kind: NameKind) -> DataFrame:
    staging = views.staging(kind)
    return conform(staging.staged, kind, staging.manifest, views.dimensions).drop(
        "lane"
    )
