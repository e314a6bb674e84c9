"""Cluster index items by their monthly changes over a year, using k-means."""

from datetime import date
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from shelfgauge.functions.periods import month_range
from shelfgauge.models.movements import log_change
from shelfgauge.operators.hierarchy import NODE_KEY
from shelfgauge.operators.index_values import latest_series_values
from shelfgauge.sources.scratch import materialize

# K-means converges to a local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_PROFILES_PER_TASK = 25_000
_MONTHS = 12


def movement_profiles(versions: DataFrame, year: int) -> DataFrame:
    """Return each series item's twelve monthly log changes for ``year``.

    Items need a positive value in every month, including the previous December.
    """
    months = month_range(date(year - 1, 12, 1), date(year, 12, 1))
    points = sort_array(collect_list(struct("time_period", "data_value")))
    levels = col("levels")
    changes = zip_with(
        F.slice(levels, 1, _MONTHS), F.slice(levels, 2, _MONTHS), log_change
    )
    return (
        latest_series_values(versions.filter(col("time_period").isin(months)))
        .filter(col("data_value") > 0)
        .groupBy(*NODE_KEY)
        .agg(points["data_value"].cast("array<double>").alias("levels"))
        .filter(array_size(levels) == len(months))
        .select(*NODE_KEY, changes.alias("profile"))
    )


def index_trend_clusters(
    versions: DataFrame, year: int, n_clusters: int = 6
) -> DataFrame:
    """Return each series item's ``cluster`` and its Euclidean ``distance`` from the centroid."""
    labelled = _assign_clusters(
        materialize(movement_profiles(versions, year)), n_clusters
    )
    # Average as decimals so the result does not depend on task completion order.
    decimal_profile = col("profile").cast("array<decimal(19,18)>")
    centroid = array(
        *(avg(decimal_profile[month]).cast("double") for month in range(_MONTHS))
    )
    centroids = broadcast(labelled.groupBy("cluster").agg(centroid.alias("mean")))
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = labelled.join(centroids, "cluster")
    return with_centroids.select(*NODE_KEY, "cluster", distance.alias("distance"))


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    n_profiles = profiles.count()
    if n_profiles == 0:
        return profiles.limit(0).withColumn("cluster", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    # Initial centroids are sampled per partition, so partitioning and order must be deterministic.
    partitioned = features.repartition(ceil(n_profiles / _PROFILES_PER_TASK), *NODE_KEY)
    training = partitioned.sortWithinPartitions(*NODE_KEY).select("features").persist()
    try:
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=n_clusters, maxIter=100, tol=1e-5, solver="row", predictionCol="cluster"
        )
        models = [k_means.setSeed(seed).fit(training) for seed in _SEEDS]
        # Compare costs to nine significant digits so floating-point noise cannot break a tie.
        best_model = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
        )
    finally:
        training.unpersist()
    return best_model.transform(features).drop("features")
