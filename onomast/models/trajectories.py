"""Cluster forenames by popularity over time, using k-means on their share of births in five periods.

Centroids are initialized deterministically from each name's peak period, and iterations can only improve on that
baseline. MLlib's DataFrame k-means uses random initialization, so its result would depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from onomast.functions.numbers import sum_where
from onomast.operators.facts import FIRST_FORENAME_YEAR
from onomast.session import materialize
from onomast.tables import FORENAMES, Table
from onomast.warehouse import Warehouse

# The last period is open-ended.
PERIOD_YEARS = 10
SHARES = [f"share_{period}" for period in range(1, 6)]
CLUSTERS = Table(
    "trajectory_clusters",
    "cluster int, size bigint, " + ", ".join(f"{name} double" for name in SHARES),
)

# K-means has converged when at most this fraction of names would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.01

Centroid = tuple[float, ...]


def build_trajectories(facts: DataFrame) -> DataFrame:
    """Compute the fraction of births in each period, per name, gender and country."""
    period = F.least(
        F.floor((F.col("year") - FIRST_FORENAME_YEAR) / PERIOD_YEARS),
        F.lit(len(SHARES) - 1),
    )
    shares = (
        (sum_where(period == index, "count") / F.sum("count")).alias(name)
        for index, name in enumerate(SHARES)
    )
    return facts.groupBy("name", *FORENAMES.series).agg(*shares)


def fit_centroids(points: DataFrame, k: int) -> list[Centroid]:
    """Fit up to `k` centroids to distinct `points` with a `weight`. Each iteration collects one row per cluster."""
    centroids = _initial_centroids(points, k)
    cluster_stats = _collect_cluster_stats(points, nearest_centroid(centroids))
    while True:
        new_centroids = [_row_to_centroid(row) for row in cluster_stats]
        reassigned = sum_where(
            nearest_centroid(new_centroids) != nearest_centroid(centroids), "weight"
        ).alias("moved")
        cluster_stats = _collect_cluster_stats(
            points, nearest_centroid(new_centroids), reassigned
        )
        if sum(row.moved for row in cluster_stats) <= CONVERGENCE_TOLERANCE * sum(
            row.size for row in cluster_stats
        ):
            return centroids
        centroids = new_centroids


def nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the index of the centroid closest to each row's shares."""
    if not centroids:
        return F.lit(0)
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def cluster_trajectories(
    warehouse: Warehouse, facts: DataFrame, k: int = 8
) -> DataFrame:
    """Return each trajectory with its `cluster`, and write each cluster's mean and size to the warehouse."""
    trajectories = materialize(build_trajectories(facts))
    points = materialize(
        trajectories.groupBy(*SHARES).agg(F.count("*").alias("weight"))
    )
    cluster = nearest_centroid(fit_centroids(points, k))
    with warehouse.transaction() as txn:
        txn.replace(CLUSTERS, _summarize_clusters(points, cluster))
    return trajectories.withColumn("cluster", cluster)


def _initial_centroids(points: DataFrame, k: int) -> list[Centroid]:
    """Seed one centroid per peak period, then greedily add the point with the highest weighted squared distance."""
    peak_period = F.array_position(F.array(*SHARES), F.greatest(*SHARES))
    centroids = [
        _row_to_centroid(row) for row in _collect_cluster_stats(points, peak_period)
    ][:k]
    while 0 < len(centroids) < k:
        costs = points.withColumn(
            "cost", F.col("weight") * F.array_min(_squared_distances(centroids))
        )
        max_cost_point = costs.orderBy(F.desc("cost"), *SHARES).first()
        if max_cost_point.cost == 0:
            break
        centroids.append(_row_to_centroid(max_cost_point))
    return centroids


def _squared_distances(centroids: list[Centroid]) -> Column:
    def distance_sql(centroid: Centroid) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(SHARES, centroid)
        )

    return F.expr(f"array({', '.join(map(distance_sql, centroids))})")


def _summarize_clusters(
    points: DataFrame, cluster: Column, *extra_aggs: Column
) -> DataFrame:
    # Round to mask floating-point differences caused by summation order across tasks.
    means = (
        F.expr(f"round(sum({name} * weight) / sum(weight), 12) AS {name}")
        for name in SHARES
    )
    return points.groupBy(cluster.alias("cluster")).agg(
        F.sum("weight").alias("size"), *means, *extra_aggs
    )


def _collect_cluster_stats(
    points: DataFrame, cluster: Column, *extra_aggs: Column
) -> list[Row]:
    return sorted(_summarize_clusters(points, cluster, *extra_aggs).collect())


def _row_to_centroid(row: Row) -> Centroid:
    return tuple(row[name] for name in SHARES)
