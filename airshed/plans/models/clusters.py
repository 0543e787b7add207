"""K-means clustering of locations by seasonal PM2.5 profile."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numeric import nan_to_null
from airshed.sources.tables import read_archive
from airshed.workspace import materialize

log = logging.getLogger(__name__)

QUARTERS = ("q1", "q2", "q3", "q4")

_MAX_FIT_ATTEMPTS = 8
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.5


def build_quarterly_profiles(daily: DataFrame) -> DataFrame:
    """Compute mean PM2.5 per location and calendar quarter across all years, dropping locations missing a quarter."""
    quarterly_means = (
        F.avg(F.when(F.quarter("date") == quarter, nan_to_null("avg_pm2_5"))).alias(
            name
        )
        for quarter, name in enumerate(QUARTERS, start=1)
    )
    return daily.groupBy("location").agg(*quarterly_means).dropna(subset=QUARTERS)


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add each profile's 0-based k-means ``cluster`` and its Euclidean ``distance`` to the cluster centroid."""
    profiles = materialize(profiles, "profiles")
    n_distinct, total_sum_of_squares = profiles.agg(
        F.count_distinct(*QUARTERS),
        F.count("*") * sum(F.var_pop(quarter) for quarter in QUARTERS),
    ).first()
    n_clusters = min(n_clusters, n_distinct)
    if n_clusters > 1:
        features = profiles.withColumn("features", array_to_vector(F.array(*QUARTERS)))
        assignments = _fit_kmeans(
            features, n_clusters, total_sum_of_squares, seed
        ).transform(features)
    else:
        assignments = profiles.withColumn("cluster", F.lit(0))

    centroids = assignments.groupBy("cluster").agg(
        F.array(*(F.avg(quarter) for quarter in QUARTERS)).alias("centre")
    )
    centroid_by_cluster = centroids.agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "centre")))
    ).scalar()
    squared_diffs = (
        F.pow(F.col(quarter) - F.col("centre")[index], 2)
        for index, quarter in enumerate(QUARTERS)
    )
    return assignments.withColumn(
        "centre", centroid_by_cluster[F.col("cluster")]
    ).select(*profiles.columns, "cluster", F.sqrt(sum(squared_diffs)).alias("distance"))


def _fit_kmeans(
    features: DataFrame, n_clusters: int, total_sum_of_squares: float, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster is empty or too much variance is unexplained."""
    candidates = []
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=n_clusters,
            seed=seed + attempt,
            initSteps=3,
            maxIter=300,
            predictionCol="cluster",
        )
        model = kmeans.fit(features)
        n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        if (
            n_empty == 0
            and model.summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE_RATIO * total_sum_of_squares
        ):
            return model
        candidates.append((n_empty, model.summary.trainingCost, attempt, model))
    n_empty, cost, _, model = min(candidates)
    log.warning(
        "the best of %d starts leaves %d clusters empty and %.0f%% of the spread unexplained",
        _MAX_FIT_ATTEMPTS,
        n_empty,
        100 * cost / total_sum_of_squares,
    )
    return model


def seasonal_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four groups by seasonal pattern, such as winter heating, steady traffic or summer dust."""
    return cluster_profiles(build_quarterly_profiles(read_archive(spark, data_dir)))
