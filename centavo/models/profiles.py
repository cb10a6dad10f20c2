"""K-means clustering of institutions by their hourly transaction distribution."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.materialize import materialize

_HOURS = range(24)

Centroids = list[list[float]]


def build_hourly_profiles(transactions: DataFrame, min_rows: int = 30) -> DataFrame:
    """Return hourly row fractions for institutions with at least `min_rows` in hours 0 to 23."""
    hour = F.col("hora_simples")
    return (
        transactions.dropna(subset="instituicao")
        .groupBy("instituicao", hour)
        .count()
        .filter(hour.between(_HOURS[0], _HOURS[-1]))
        .groupBy("instituicao")
        .agg(
            F.sum("count").alias("n_rows"),
            F.map_from_entries(F.collect_list(F.struct(hour, "count"))).alias("counts"),
        )
        .filter(F.col("n_rows") >= min_rows)
        .select(
            "instituicao",
            "n_rows",
            F.transform(
                F.lit(list(_HOURS)),
                lambda h: F.zeroifnull(F.col("counts")[h]) / F.col("n_rows"),
            ).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, tolerance: float = 0.001
) -> DataFrame:
    """Assign each profile a 1-based k-means `cluster_no` and its `distance` to the cluster mean.

    No cluster is empty, and there are fewer than `n_clusters` only if there are fewer distinct
    profiles. Stops when no profile is more than `tolerance` closer to another cluster's mean.
    """
    profiles = materialize(profiles)
    centroids = means = _init_centroids(profiles, [], n_clusters)
    while centroids:
        means = _compute_centroids(profiles, centroids)
        if len(means) < len(centroids):
            centroids = _init_centroids(profiles, means, n_clusters)
        elif max(map(math.dist, means, centroids)) > tolerance / 2:
            centroids = means
        else:
            break
    return profiles.withColumn("cluster_no", _nearest_centroid(centroids)).select(
        "instituicao",
        "n_rows",
        "cluster_no",
        F.sqrt(F.get(_squared_distances(means), F.col("cluster_no") - 1)).alias(
            "distance"
        ),
    )


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        squared_distance_to,
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _init_centroids(
    profiles: DataFrame, centroids: Centroids, n_clusters: int
) -> Centroids:
    """Extend `centroids` up to `n_clusters` using weighted farthest-first initialization.

    Weighting the squared distance by row count avoids picking a small institution's noisy profile.
    """
    while len(centroids) < n_clusters:
        min_sq_distance = F.coalesce(
            F.array_min(_squared_distances(centroids)), F.lit(1.0)
        )
        weighted_distance = min_sq_distance * F.col("n_rows")
        farthest = (
            profiles.filter(min_sq_distance > 0)
            .orderBy(F.desc(weighted_distance), "instituicao")
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, farthest["profile"]]
    return centroids


def _compute_centroids(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Assign profiles to their nearest centroid and return the mean of each non-empty cluster."""
    hourly_means = (
        profiles.withColumn("cluster_no", _nearest_centroid(centroids))
        .select("cluster_no", F.posexplode("profile").alias("hour", "fraction"))
        .groupBy("cluster_no", "hour")
        .avg("fraction")
    )
    means: dict[int, list[float]] = {}
    for cluster_no, _hour, fraction in sorted(hourly_means.collect()):
        means.setdefault(cluster_no, []).append(fraction)
    return list(means.values())
