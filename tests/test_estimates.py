"""Test sketches and models against exact results, brute-force references and held-out data."""

import hashlib
import random
from itertools import product

import numpy as np
import pandas as pd
import pytest

from onomast.models import families, forecast, gender, trajectories
from onomast.operators import sketches
from onomast.plans import estimates
from onomast.tables import FORENAMES
from onomast.warehouse import Warehouse
from tests import brute_force
from tests.builders import assert_rows_equal, run_sql

SERIES_KEY_COLUMNS = ["name", "gender_id", "country_id"]


@pytest.fixture(scope="module")
def facts(data_dir):
    return run_sql("labelled_forenames", data_dir).to_pandas()


def test_saturated_sketches_are_size_bounded_and_order_independent(spark):
    names_df = spark.range(200_000).selectExpr(
        "'any' AS kind", "1 AS country_id", "2020 + id % 3 AS year", "id AS name"
    )
    sketch_dfs = [
        sketches.build_name_sketches(df)
        for df in (names_df, names_df.repartition(5, "name"))
    ]
    original_df, repartitioned_df = map(sketches.distinct_names_by_decade, sketch_dfs)
    assert_rows_equal(original_df, repartitioned_df)
    assert original_df.first().distinct_names == pytest.approx(200_000, rel=0.05)
    assert max(len(row.sketch) for row in sketch_dfs[0].collect()) < 66_000


def test_approx_quantiles_are_within_rank_error(spark, data_dir, facts):
    sorted_counts = {
        key: np.sort(group["count"])
        for key, group in facts.groupby(["country_id", "gender_id", "year"])
    }
    estimated = estimates.approx_count_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.name_count for row in estimated} == {
        key: len(counts) for key, counts in sorted_counts.items()
    }
    for row in estimated:
        for column, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(sorted_counts[row[:3]] == row[column]) + 1
            assert (
                np.abs(ranks - quantile * row.name_count).min()
                <= 0.005 * row.name_count + 1
            )


def assert_finds_frequent_names(result_df, raw_pdf):
    exact_counts = raw_pdf.groupby(["source_id", "name"]).size()
    totals = raw_pdf.groupby("source_id").name.count()
    rows = result_df.collect()
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * totals[key[0]]
    } <= {row[:2] for row in rows}
    for row in rows:
        assert row.source_rows == totals[row.source_id]
        assert (
            abs(row.estimated_rows - exact_counts[row[:2]])
            <= 0.0025 * row.source_rows
            <= exact_counts[row[:2]]
        )


def test_frequent_names(spark, data_dir):
    raw_pdf = pd.read_parquet(f"{data_dir}/raw_forenames.parquet")
    assert_finds_frequent_names(
        estimates.approx_frequent_raw_names(spark, data_dir), raw_pdf
    )


def test_finds_frequent_names_when_cardinality_exceeds_sketch_size(spark):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'Frequent' WHEN id % 500 = 1 THEN 'Rare' ELSE string(id) END AS name"
    raw_df = spark.range(200_000).selectExpr("'main' AS source_id", name_expr)
    assert_finds_frequent_names(
        sketches.frequent_names(raw_df), raw_df.toArrow().to_pandas()
    )


def make_long_name_pairs(rng):
    """Yield names near the prefilter length threshold, each followed by a variant edited near an end or the middle."""
    for length, position, edit in product(
        range(62, 68), [0, 30, 31, 32, 33, 34, 61], ["", "X", "X{}", "XX{}"]
    ):
        name = "".join(rng.choices("abcdef", k=length))
        yield from (
            name,
            name[:position] + edit.format(name[position]) + name[position + 1 :],
        )


def test_spelling_families_match_pairwise_reference(spark, like_a_cluster):
    rng, long_name = random.Random(3), "Long" * 16
    short_names = {
        "".join(rng.choices("abÉ\N{MATHEMATICAL BOLD SMALL A}", k=rng.randint(1, 6)))
        for _ in range(600)
    }
    births = {
        1: {
            name: rng.randint(1, 9)
            for name in [
                *sorted(short_names),
                long_name,
                long_name[1:],
                long_name[2:],
                long_name + "x",
                long_name + "y",
            ]
        },
        2: {name: rng.randint(1, 9) for name in make_long_name_pairs(rng)},
        3: {"a" * length: length for length in range(1, 80)}
        | {"ab": 1, "xy": 5, "yx": 6},
    }
    rows = [
        (name, gender_id, 1, 2020, count)
        for gender_id, names in births.items()
        for name, count in names.items()
    ]
    expected = [
        (gender_id, *row)
        for gender_id, names in births.items()
        for row in brute_force.spelling_families(names)
    ]
    assert_rows_equal(
        families.build_spelling_families(
            spark.createDataFrame(rows, FORENAMES.facts.schema)
        ),
        expected,
    )


def test_gender_model_meets_last_letter_baseline(spark, sample_dir, tmp_path):
    facts = run_sql("labelled_forenames", sample_dir).to_pandas()
    male_margin = (
        facts["count"]
        .where(facts.gender_code == "M", -facts["count"])
        .groupby(facts.name)
        .sum()
    )
    labels = (male_margin > 0).map({True: "M", False: "F"})
    test_mask = np.array(
        [hashlib.sha256(name.encode()).hexdigest()[0] in "012" for name in labels.index]
    )
    mostly_male = (labels[~test_mask] == "M").groupby(
        lambda name: name[-1]
    ).mean() > 0.5
    baseline = np.mean(
        [
            mostly_male.get(name[-1], False) == (label == "M")
            for name, label in labels[test_mask].items()
        ]
    )

    predictions = (
        estimates.predict_name_gender(spark, sample_dir, out=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert dict(zip(predictions.name, predictions.label)) == labels[test_mask].to_dict()
    assert (
        predictions.p_female.between(0, 1).all()
        and ((predictions.p_female >= 0.5) == (predictions.predicted == "F")).all()
    )
    accuracy = (predictions.predicted == predictions.label).mean()
    assert accuracy >= baseline - 0.01
    report = Warehouse(spark, str(tmp_path)).read(gender.GENDER_MODEL_REPORT).first()
    assert (report.accuracy, report.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


def test_forecast_beats_previous_year_baseline(spark, sample_dir, tmp_path):
    facts = run_sql("labelled_forenames", sample_dir).to_pandas()
    previous, latest = (
        facts[facts.year == facts.series_latest - lag] for lag in (1, 0)
    )
    expected = previous[[*SERIES_KEY_COLUMNS, "series_latest", "count"]].merge(
        latest[[*SERIES_KEY_COLUMNS, "count"]], "left", SERIES_KEY_COLUMNS
    )

    result_df = estimates.forecast_name_counts(spark, sample_dir, out=str(tmp_path))
    assert_rows_equal(
        result_df.drop("predicted_count").fillna(0),
        expected.fillna(0).itertuples(index=False),
    )
    predictions = result_df.dropna().toArrow().to_pandas()
    log_mae, baseline_log_mae = (
        (np.log1p(predictions[column]) - np.log1p(predictions.actual_count))
        .abs()
        .mean()
        for column in ("predicted_count", "previous_count")
    )
    assert log_mae < baseline_log_mae
    report = Warehouse(spark, str(tmp_path)).read(forecast.FORECAST_REPORT).first()
    assert tuple(report) == pytest.approx((len(predictions), log_mae, baseline_log_mae))


def test_backtest_does_not_leak_held_out_year(spark, tmp_path):
    def run_backtest(latest_count):
        counts = {2020: 5, 2021: 9, 2022: 4, 2023: 8, 2024: latest_count}
        facts_df = spark.createDataFrame(
            [("Ann", 1, 1, *entry) for entry in counts.items()], FORENAMES.facts.schema
        )
        return (
            forecast.backtest(Warehouse(spark, str(tmp_path)), facts_df)
            .select("predicted_count")
            .collect()
        )

    assert run_backtest(1) == run_backtest(1000)


def test_clusters_converge_and_meet_peak_period_baseline(
    spark, data_dir, facts, tmp_path
):
    result = (
        estimates.cluster_name_trajectories(spark, data_dir, out=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    result = result.set_index(SERIES_KEY_COLUMNS).sort_index()
    shares = result[trajectories.SHARES]
    periods = facts.assign(period=((facts.year - 1975) // 10).clip(upper=4))
    periods = (
        periods.pivot_table("count", SERIES_KEY_COLUMNS, "period", "sum")
        .reindex(columns=range(5))
        .fillna(0)
        .sort_index()
    )
    assert np.allclose(shares, periods.div(periods.sum(axis=1), axis=0))

    def compute_inertia(labels):
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert result.cluster.between(0, 7).all() and compute_inertia(
        result.cluster
    ) <= compute_inertia(shares.idxmax(axis=1))
    centroids = shares.groupby(result.cluster).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (centroids.index[distances.argmin(axis=1)] == result.cluster).mean() >= 0.95
    stored_clusters = (
        Warehouse(spark, str(tmp_path))
        .read(trajectories.CLUSTERS)
        .orderBy("cluster")
        .toArrow()
        .to_pandas()
    )
    assert np.allclose(
        stored_clusters[trajectories.SHARES], centroids
    ) and stored_clusters["size"].sum() == len(result)
