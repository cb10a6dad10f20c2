"""Exact distribution statistics for transaction amounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.distributed.lookup import lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.quantiles import ceil_fraction, exact_percentiles
from centavo.distributed.running import add_running_aggregates
from centavo.functions.aggregates import weighted_total
from centavo.functions.amounts import safe_divide


def count_by_amount(transactions: DataFrame, *keys: str) -> DataFrame:
    """Count rows per `keys` and distinct amount as `copies`, greatly reducing the row count."""
    return transactions.groupBy(*keys, "valor").agg(F.count("*").alias("copies"))


def largest_transactions(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each institution's largest transactions, breaking ties by date, id, time and type.

    Spark applies the `top_n` limit per task, so an institution's full data is never shuffled.
    """
    tie_breakers = map(F.asc_nulls_last, ("data", "id", "hora_completa", "tipo"))
    rank_window = Window.partitionBy("instituicao").orderBy(
        F.desc("valor"), *tie_breakers
    )
    return (
        transactions.dropna(subset="instituicao")
        .withColumn("posicao", F.row_number().over(rank_window))
        .filter(F.col("posicao") <= top_n)
        .select(
            "instituicao", "posicao", "id", "valor", "data", "hora_completa", "tipo"
        )
    )


def compute_institution_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact quartiles and tail percentiles of each institution's amounts."""
    return exact_percentiles(transactions, ["instituicao"], [25, 50, 75, 90, 99])


def compute_decile_shares(transactions: DataFrame) -> DataFrame:
    """Compute the range, total and share of each decile, in ascending order of amount.

    Position i of n is in decile `ceiling(10 i / n)`. Only distinct amounts are sorted: each
    covers a range of positions, which is split across the deciles it overlaps.
    """
    amounts = materialize(count_by_amount(transactions))
    n_rows, total = amounts.agg(
        F.sum("copies"), weighted_total(F.col("copies"))
    ).first()
    n = F.lit(n_rows).cast("long")
    decile = F.col("decile")
    running_count = F.col("through")
    preceding_count = running_count - F.col("copies")

    def get_decile_end(decile_no: Column) -> Column:
        return F.call_function("div", n * decile_no, F.lit(10))

    overlapping_deciles = F.sequence(
        ceil_fraction(preceding_count + 1, 10, n), ceil_fraction(running_count, 10, n)
    )
    overlap_count = F.least(running_count, get_decile_end(decile)) - F.greatest(
        preceding_count, get_decile_end(decile - 1)
    )
    return (
        add_running_aggregates(amounts, [], ["valor"], {"through": F.col("copies")})
        .withColumn("decile", F.explode(overlapping_deciles))
        .filter(overlap_count > 0)
        .groupBy("decile")
        .agg(
            F.sum(overlap_count).alias("n_rows"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
            weighted_total(overlap_count).alias("soma_valor"),
        )
        .withColumn("decile", decile.cast("int"))
        .withColumn("share", safe_divide(F.col("soma_valor"), F.lit(total)))
    )


def find_outliers(transactions: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return rows over `iqr_multiplier` IQRs below Q1 or above Q3 for their institution and type."""
    keys = ["instituicao", "tipo"]
    margin = (F.col("p75") - F.col("p25")) * iqr_multiplier
    fences = exact_percentiles(transactions, keys, [25, 75]).select(
        *keys,
        (F.col("p25") - margin).alias("low_fence"),
        (F.col("p75") + margin).alias("high_fence")
    )
    df = transactions.select("id", "data", *keys, "valor")
    return (
        lookup(df, fences, keys)
        .filter(~F.col("valor").between(F.col("low_fence"), F.col("high_fence")))
        .select(*df.columns, "low_fence", "high_fence")
    )
