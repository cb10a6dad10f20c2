"""Exact percentiles of the amount per group, without a full sort of any group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.distributed.lookup import lookup
from centavo.functions.amounts import amount_bucket

# Buckets are about 3% wide, which gives fewer than 2,400 per group.
_BUCKETS_PER_LOG_UNIT = 32


def ceil_fraction(
    count: Column, numerator: Column | int, denominator: Column | int
) -> Column:
    """Compute `ceiling(count * numerator / denominator)` using integer arithmetic."""
    return F.call_function(
        "div", count * numerator + denominator - 1, F.lit(denominator)
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute `n_rows` and one column per percentile (e.g. `p50`) for each group of non-null keys.

    Percentile p is the `valor` at ascending rank `ceiling(p * n_rows / 100)`, with rows weighted by
    `weight_col` if given. The first pass builds a histogram to find the bucket containing each
    rank. The second counts rows per distinct amount in those buckets only, which keeps the shuffle
    small.
    """
    row_count = F.sum(weight_col) if weight_col else F.count("*")
    bucket = amount_bucket(F.col("valor"), _BUCKETS_PER_LOG_UNIT)
    bucketed = df.dropna(subset=list(keys)).withColumn("band", bucket)

    group_window = Window.partitionBy(*keys)
    target_rank = ceil_fraction(F.col("n_rows"), F.col("percent"), 100)
    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(row_count.alias("in_band"))
        .withColumns(
            {
                "n_rows": F.sum("in_band").over(group_window),
                "below": F.sum("in_band").over(group_window.orderBy("band"))
                - F.col("in_band"),
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("place", target_rank - F.col("below"))
        .filter(F.col("place").between(1, F.col("in_band")))
        .select(*keys, "band", "n_rows", "percent", "place")
    )

    amount_window = Window.partitionBy(*keys, "percent").orderBy("valor")
    candidates = (
        lookup(bucketed, target_buckets, [*keys, "band"])
        .groupBy(*keys, "n_rows", "percent", "place", "valor")
        .agg(row_count.alias("at_amount"))
        .withColumn("through", F.sum("at_amount").over(amount_window))
        .filter(F.col("through") >= F.col("place"))
    )
    return candidates.groupBy(*keys, "n_rows").agg(
        *(
            F.min(F.when(F.col("percent") == p, F.col("valor"))).alias(f"p{p}")
            for p in percentiles
        )
    )
