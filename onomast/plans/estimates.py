"""Plans for approximate aggregations and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onomast.models import families, forecast, gender, trajectories
from onomast.operators import sketches
from onomast.plans.context import open_read_views, open_write_views
from onomast.tables import FORENAMES, NAME_SKETCHES, RAW_FORENAMES
from onomast.views import union_by_kind


def approx_distinct_names(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per kind, country and year, and use them to estimate distinct names per decade."""
    views = open_write_views(spark, data_dir, out)
    with views.warehouse.transaction() as txn:
        sketches_df = txn.replace(
            NAME_SKETCHES, sketches.build_name_sketches(union_by_kind(views.fact_keys))
        )
    return sketches.distinct_names_by_decade(sketches_df)


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of births per name, to profile the long tail."""
    return sketches.count_quantiles(open_read_views(spark, data_dir).facts(FORENAMES))


def approx_frequent_raw_names(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent spellings (heavy hitters) in each source's raw forename rows."""
    return sketches.frequent_names(
        open_read_views(spark, data_dir).read(RAW_FORENAMES), min_share
    )


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group forename spelling variants into families, with the most popular spelling as the canonical form."""
    return families.build_spelling_families(
        open_read_views(spark, data_dir).facts(FORENAMES)
    )


def predict_name_gender(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Train a spelling-based gender classifier, save it with its accuracy, and return predictions for unseen names."""
    views = open_write_views(spark, data_dir, out)
    return gender.train_and_evaluate(
        views.warehouse, views.facts(FORENAMES), views.dimensions
    )


def forecast_name_counts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Train a one-year-ahead birth forecast, backtest it on the latest year, and save the model and its error."""
    views = open_write_views(spark, data_dir, out)
    return forecast.backtest(views.warehouse, views.facts(FORENAMES))


def cluster_name_trajectories(
    spark: SparkSession, data_dir: str, *, clusters: int = 8, out: str | None = None
) -> DataFrame:
    """Cluster forenames by their popularity trend over five decades."""
    views = open_write_views(spark, data_dir, out)
    return trajectories.cluster_trajectories(
        views.warehouse, views.facts(FORENAMES), clusters
    )
