"""Cluster SKUs by their day-of-week sales profile."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    dayofweek,
    expr,
    lit,
    sqrt,
    zip_with,
)

from tillcast.functions import arrays
from tillcast.session import run_concurrently
from tillcast.settings import MIN_FORECAST_ROWS, SEED, WEEK
from tillcast.sources.scratch import materialize

_RESTARTS = 3
_MAX_ITERATIONS = 100
# Enough k-means|| initialization steps to find a rare profile when there are few distinct ones.
_SEEDING_STEPS = 5


def weekday_profiles(daily: DataFrame) -> DataFrame:
    """Return each SKU's mean units per weekday (Sunday first), normalized to a mean of 1.

    SKUs with too few rows, a missing weekday or no sales are excluded.
    """
    means = (
        expr(f"avg(units_sold) FILTER (WHERE dow = {dow})")
        for dow in range(1, WEEK + 1)
    )
    skus = (
        daily.withColumn("dow", dayofweek("sale_date"))
        .groupBy("sku_id")
        .agg(count("*").alias("row_count"), array(*means).alias("means"))
    )
    skus = skus.withColumn("level", arrays.mean(col("means")))
    eligible_skus = skus.filter(
        (col("row_count") >= MIN_FORECAST_ROWS) & (col("level") > 0)
    )
    return eligible_skus.selectExpr(
        "sku_id", "transform(means, mean -> mean / level) AS profile"
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no``, the cluster's ``centroid`` and the Euclidean ``distance`` to it."""
    profiles = materialize(profiles, "weekday-profiles")
    centers = _find_centers(profiles, n_clusters)
    distances = array(*(_distance(lit(center)) for center in centers)).cast(
        "array<double>"
    )
    nearest = array_position(distances, array_min(distances)) - 1
    assigned = profiles.withColumn("cluster_no", nearest.cast("int"))

    mean_profile = array(*(avg(col("profile")[day]) for day in range(WEEK)))
    # Small enough to broadcast: one row per cluster.
    centroids = broadcast(
        assigned.groupBy("cluster_no").agg(mean_profile.alias("centroid"))
    )
    clustered = assigned.join(centroids, "cluster_no").select(
        *assigned.columns, "centroid"
    )
    return clustered.withColumn("distance", _distance(col("centroid")))


def _find_centers(profiles: DataFrame, n_clusters: int) -> list[Sequence[float]]:
    """Return the cluster centers from the lowest-cost k-means restart.

    If there are at most ``n_clusters`` distinct profiles, return those instead.
    """
    distinct = profiles.select("profile").distinct().take(n_clusters + 1)
    if len(distinct) <= n_clusters:
        return sorted(row.profile for row in distinct)
    # MLlib requires an array type with non-nullable elements.
    points = profiles.selectExpr(
        "transform(profile, mean -> coalesce(mean, 0)) AS features"
    )
    k_means = partial(
        KMeans, k=n_clusters, initSteps=_SEEDING_STEPS, maxIter=_MAX_ITERATIONS
    )
    runs = (
        partial(k_means(seed=SEED + restart).fit, points)
        for restart in range(_RESTARTS)
    )
    best = min(
        run_concurrently(profiles.sparkSession, *runs),
        key=lambda m: m.summary.trainingCost,
    )
    return sorted(center.tolist() for center in best.clusterCenters())


def _distance(center: Column) -> Column:
    squared_diffs = zip_with("profile", center, lambda x, y: (x - y) * (x - y))
    return sqrt(arrays.total(squared_diffs))
