"""Cluster hosts by their daily CPU load profile, to plan placement and maintenance."""

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.functions.epochs import DAY, HOUR, hour_of_day
from gaugemill.operators.samples import host_cpu
from gaugemill.schemas import VALUE
from gaugemill.session import truncate_lineage

_HOURS_PER_DAY = DAY // HOUR

_FINE_CLUSTERS_PER_GROUP = 20
_MAX_ITERATIONS = 50


def build_daily_profiles(samples: DataFrame) -> DataFrame:
    """Build each host's mean-centred load profile by UTC hour, dropping hosts missing any hour."""
    means = F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))["mean"]
    return (
        host_cpu(samples)
        .groupBy("source", hour_of_day(F.col("timestamp")).alias("hour_of_day"))
        .agg(F.avg(VALUE).alias("mean"))
        .groupBy("source")
        .agg(means.alias("means"))
        .filter(F.size("means") == _HOURS_PER_DAY)
        .withColumn("level", _array_sum(F.col("means")) / _HOURS_PER_DAY)
        .select(
            "source",
            F.transform(
                "means", lambda mean: _round_float_noise(mean - F.col("level"))
            ).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, groups: int = 5, n_restarts: int = 200
) -> DataFrame:
    """Add a ``group_id`` by k-means, or one per distinct profile if there are at most ``groups``.

    K-means often converges to a poor local optimum, and every restart would rescan all hosts.
    The hosts are therefore pre-clustered into a fixed number of fine clusters. The restarts run
    on their weighted centroids, and the best result is refined on all hosts.
    """
    profiles = truncate_lineage(profiles)
    distinct_profiles = sorted(
        row[0] for row in profiles.select("profile").distinct().take(groups + 1)
    )
    if len(distinct_profiles) <= groups:
        return _assign_nearest_centroid(profiles, distinct_profiles)

    # Only the row solver handles fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=groups * _FINE_CLUSTERS_PER_GROUP,
        initSteps=groups,
        maxIter=5,
        seed=0,
        solver="row",
    )
    fine_model = kmeans.fit(
        profiles.select(array_to_vector("profile").alias("features"))
    )
    centroids = np.array(fine_model.clusterCenters())
    sizes = np.array(fine_model.summary.clusterSizes[: len(centroids)])
    fits = (
        _weighted_k_means(centroids, sizes, groups, seed) for seed in range(n_restarts)
    )
    return refine_clusters(
        profiles, min(fits, key=lambda fit: fit[0])[1].tolist(), groups
    )


def refine_clusters(
    profiles: DataFrame, centroids: list[list[float]], groups: int
) -> DataFrame:
    """Run Lloyd's algorithm from ``centroids`` until it converges with ``groups`` clusters.

    A missing or empty cluster is reseeded at the host farthest from all centroids. Each iteration
    reduces the total squared distance, so the loop terminates given enough distinct profiles.
    """
    while True:
        assignments = _assign_nearest_centroid(profiles, centroids)
        updated = [
            group.mean_profile
            for group in sorted(compute_centroids(assignments).collect())
        ]
        if len(updated) < groups:
            farthest = F.max_by("profile", _nearest_centroid(updated))
            updated.append(profiles.agg(farthest).first()[0])
        if len(updated) == len(centroids) and np.allclose(
            updated, centroids, 1e-12, 1e-12, equal_nan=True
        ):
            return assignments
        centroids = updated


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's host count and centroid (``mean_profile``)."""
    centroid = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(_HOURS_PER_DAY))
    )
    return assignments.groupBy("group_id").agg(
        F.count("*").alias("n_hosts"), centroid.alias("mean_profile")
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute each host's daily range (``swing``) and squared ``distance`` to its centroid."""
    return assignments.join(centroids, "group_id").select(
        "source",
        (F.array_max("profile") - F.array_min("profile")).alias("swing"),
        "group_id",
        _squared_distance_to(F.col("mean_profile")).alias("distance"),
    )


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, groups: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization; return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(points[:, None] - centroids).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids, seed_weights = points[:0], weights
    while len(centroids) < groups and seed_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        membership = weights * (
            squared_distances(centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        sizes = membership.sum(axis=1, keepdims=True)
        if not sizes.all() or np.allclose(membership @ points / sizes, centroids):
            break
        centroids = membership @ points / sizes
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    return profiles.withColumn("group_id", _nearest_centroid(centroids)["group_id"])


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared distance to the nearest centroid and its ``group_id``."""
    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    distances = F.transform(
        centroid_array,
        lambda centroid, i: F.struct(
            _squared_distance_to(centroid), i.alias("group_id")
        ),
    )
    return F.array_min(distances)


def _squared_distance_to(centroid: Column) -> Column:
    return _array_sum(F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _round_float_noise(value: Column) -> Column:
    """Round off floating-point error so loads that differ by a constant give equal profiles."""
    return F.round(value, 11) + 0.0
