"""Transaction amount tiers derived with k-means clustering."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.materialize import materialize
from centavo.functions.aggregates import weighted_total
from centavo.operators.distribution import count_by_amount


def compute_amount_tiers(
    transactions: DataFrame,
    initial_centroids: Sequence[float] = (1, 2, 3, 4, 5),
    max_iterations: int = 20,
) -> DataFrame:
    """Run k-means on log10 of the positive amounts and return each tier's range, count and total.

    Tiers are numbered from 1 in ascending order of `initial_centroids`. Ties go to the lower tier,
    and an empty tier keeps its centroid. Transactions are scanned once; each iteration runs over
    the distinct amounts and collects one row per tier.
    """
    frequency = F.col("copies")
    amounts = materialize(
        count_by_amount(transactions.filter(F.col("valor") > 0)).withColumn(
            "x", F.log10("valor")
        )
    )
    weighted_mean = F.sum(F.col("x") * frequency) / F.sum(frequency)

    centroids = sorted(initial_centroids)
    sizes = None
    for _ in range(max_iterations - 1):
        tiers = (
            amounts.groupBy(_nearest_tier(centroids))
            .agg(weighted_mean, F.sum(frequency))
            .collect()
        )
        for tier, mean, _size in tiers:
            centroids[tier - 1] = mean
        # Tiers are intervals, so unchanged sizes imply unchanged assignments and convergence.
        sizes, previous_sizes = {tier: size for tier, _mean, size in tiers}, sizes
        if sizes == previous_sizes:
            break

    return amounts.groupBy(_nearest_tier(centroids).alias("tier")).agg(
        F.pow(10, weighted_mean).alias("center_valor"),
        F.sum(frequency).alias("n_rows"),
        F.min("valor").alias("min_valor"),
        F.max("valor").alias("max_valor"),
        weighted_total(frequency).alias("soma_valor"),
    )


def _nearest_tier(centroids: Sequence[float]) -> Column:
    """Return the tier of `x` by counting the boundaries below it, as centroids stay sorted."""
    boundaries = F.lit([(low + high) / 2 for low, high in pairwise(centroids)])
    return F.size(F.filter(boundaries, lambda boundary: boundary < F.col("x"))) + 1
