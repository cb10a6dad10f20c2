"""Outlier-resistant mean transaction amounts using iterative sigma clipping."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.quantiles import exact_percentiles
from centavo.functions.amounts import cents

# Prevents floating-point error from excluding an amount that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-12


def clipped_averages(
    transactions: DataFrame, n_sigma: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute each institution's mean amount after sigma clipping.

    Each iteration permanently drops amounts more than `n_sigma` sample standard deviations from the
    mean of the remaining amounts. The `rounds` column counts the iterations that dropped any.

    The retained amounts always form an interval, so an iteration only updates two bounds per
    institution. It scans the distinct amounts with their counts and shuffles only aggregates.
    Amounts are stored as an `offset` in cents from the institution's median to avoid losing
    precision when squared.
    """
    institutions_df = materialize(
        exact_percentiles(transactions, ["instituicao"], [50]).select(
            F.monotonically_increasing_id().alias("key"),
            "instituicao",
            "n_rows",
            cents(F.col("p50")).alias("median"),
        )
    )
    institution_lookup = Lookup.of(institutions_df, ["instituicao"])
    amounts_df = materialize(
        institution_lookup.join(transactions)
        .groupBy("key", "median", "valor")
        .agg(F.count("*").alias("copies"))
        .select(
            "key", (cents(F.col("valor")) - F.col("median")).alias("offset"), "copies"
        )
    )
    initial_bounds_df = institutions_df.select(
        "key",
        F.lit(float("-inf")).alias("low"),
        F.lit(float("inf")).alias("high"),
        F.col("n_rows").alias("n_kept"),
        F.lit(0).alias("rounds"),
    )

    moment_exprs = _moments()
    bound_exprs = _tighten_bounds(n_sigma)
    bounds = Lookup.of(initial_bounds_df, ["key"])
    for iteration in range(max_iterations):
        # An institution has converged once an iteration drops none of its amounts.
        is_active = F.col("rounds") >= iteration - 1
        active_bounds = replace(bounds, table=bounds.table.filter(is_active))
        updated_df = (
            active_bounds.join(amounts_df)
            .groupBy("key")
            .agg(*moment_exprs)
            .select("key", *bound_exprs)
        )
        bounds = bounds.followed_by(
            updated_df.union(bounds.table.filter(~is_active)).hint("rebalance")
        )

    total_cents = F.col("median").cast("double") * F.col("n_kept") + F.col("sum")
    return (
        institutions_df.join(
            bounds.join(amounts_df).groupBy("key").agg(*moment_exprs), "key"
        )
        .withColumn("ticket_medio", total_cents / F.col("n_kept") / 100)
        .select("instituicao", "n_rows", "n_kept", "ticket_medio", "rounds")
    )


def _moments() -> list[Column]:
    """Build aggregates for the bounds and the count, sum and sum of squares of in-range offsets."""
    offset = F.col("offset").cast("double")
    weight = F.when(offset.between(F.col("low"), F.col("high")), F.col("copies"))
    any_clipped = F.sum(weight) < F.max("n_kept")
    return [
        F.max("low").alias("low"),
        F.max("high").alias("high"),
        F.sum(weight).alias("n_kept"),
        (F.max("rounds") + any_clipped.cast("int")).alias("rounds"),
        F.sum(offset * weight).alias("sum"),
        F.sum(offset * offset * weight).alias("squares"),
    ]


def _tighten_bounds(n_sigma: float) -> list[Column]:
    """Narrow the bounds to the mean +/- `n_sigma` standard deviations, unless one amount remains."""
    n_kept = F.col("n_kept")
    mean = F.col("sum") / n_kept
    sum_sq_dev = F.greatest(F.col("squares") - F.col("sum") * mean, F.lit(0.0))
    margin = F.sqrt(F.try_divide(sum_sq_dev, n_kept - 1)) * n_sigma * _TOLERANCE_FACTOR
    return [
        F.greatest("low", mean - margin).alias("low"),
        F.least("high", mean + margin).alias("high"),
        n_kept,
        F.col("rounds"),
    ]
