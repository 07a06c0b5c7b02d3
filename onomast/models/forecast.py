"""Forecast a forename's births one year ahead.

Yearly counts revert to a slowly moving mean. On a logarithmic scale, the model is

    next year = this year + drift + pull * (mean of the recent years - this year)

with one `drift` and `pull` (mean reversion rate) per country and gender. Ridge regression estimates them from
a few sums, so all models are fitted in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.session import materialize
from onomast.tables import FORENAMES, Table
from onomast.warehouse import Warehouse

FORECAST_MODELS = Table(
    "forecast_models",
    "gender_id bigint, country_id bigint, examples bigint, drift double, pull double",
)
FORECASTS = Table(
    "forecasts",
    "name string, gender_id bigint, country_id bigint, year int, previous_count bigint, actual_count bigint,"
    " predicted_count double",
)
FORECAST_REPORT = Table(
    "forecast_report", "tested_names bigint, error double, baseline_error double"
)

SERIES_KEYS = list(FORENAMES.series)
RECENT_YEARS = 5
# Ridge penalties that shrink the model of a series with few examples towards "no change".
PULL_PENALTY = 2.0
DRIFT_PENALTY = 500.0
# Log-scale differences are clipped to this magnitude, so that a mistyped count cannot distort the model.
MAX_STEP = 1.0


def build_observations(facts: DataFrame) -> DataFrame:
    """Add each fact's `gap` to its name's rolling mean, and `next_count` if the following year has a count."""
    history_window = Window.partitionBy("name", *SERIES_KEYS).orderBy("year")
    rolling_mean = F.avg(F.log1p("count")).over(
        history_window.rangeBetween(1 - RECENT_YEARS, 0)
    )
    next_count = F.when(
        F.lead("year").over(history_window) == F.col("year") + 1,
        F.lead("count").over(history_window),
    )
    return facts.withColumns(
        {"gap": _clip_step(rolling_mean - F.log1p("count")), "next_count": next_count}
    )


def fit(observations: DataFrame) -> DataFrame:
    """Estimate `drift` and `pull` for each country and gender."""
    gap = F.col("gap")
    step = _clip_step(F.log1p("next_count") - F.log1p("count"))
    pull = F.sum(gap * step) / (F.sum(gap * gap) + PULL_PENALTY)
    drift = (F.sum(step) - pull * F.sum(gap)) / (F.count("*") + DRIFT_PENALTY)
    examples = observations.where("next_count IS NOT NULL").groupBy(*SERIES_KEYS)
    return examples.agg(
        F.count("*").alias("examples"), drift.alias("drift"), pull.alias("pull")
    )


def forecast(observations: DataFrame, models: DataFrame) -> DataFrame:
    """Return the `predicted_count` for the year after each observation, using one model per country and gender."""
    return observations.join(F.broadcast(models), SERIES_KEYS, "left").selectExpr(
        "name",
        *SERIES_KEYS,
        "year + 1 AS year",
        "count AS previous_count",
        "next_count AS actual_count",
        "round(greatest(expm1(log1p(count) + coalesce(drift + pull * gap, 0)), 0), 4) AS predicted_count",
    )


def backtest(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Forecast each series' latest year from its earlier ones; store the models, forecasts and error metrics."""
    observations = materialize(build_observations(facts))
    latest_years = observations.groupBy(*SERIES_KEYS).agg(F.max("year").alias("latest"))
    with_latest_year = observations.join(F.broadcast(latest_years), SERIES_KEYS)
    with warehouse.transaction() as txn:
        models = txn.replace(
            FORECAST_MODELS, fit(with_latest_year.where("year + 1 < latest"))
        )
        forecasts = txn.replace(
            FORECASTS, forecast(with_latest_year.where("year + 1 = latest"), models)
        )
        error_metrics = forecasts.selectExpr(
            "count(actual_count) AS tested_names",
            "avg(abs(log1p(predicted_count) - log1p(actual_count))) AS error",
            "avg(abs(log1p(previous_count) - log1p(actual_count))) AS baseline_error",
        )
        txn.replace(FORECAST_REPORT, error_metrics)
    return forecasts


def _clip_step(step: Column) -> Column:
    return F.least(F.greatest(step, F.lit(-MAX_STEP)), F.lit(MAX_STEP))
