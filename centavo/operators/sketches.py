"""Approximate aggregations using fixed-size, mergeable sketches: one pass, minimal shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import salt
from centavo.functions.amounts import cents
from centavo.functions.dates import month_key

# 2^13 registers give a standard error of about 1.2%.
_HLL_BITS = 13
# Keeps the rank error below 0.07% with 99% confidence.
_KLL_SIZE = 4096
# Roughly the square root of a very large table's scan task count, to balance the two merge stages.
_MERGE_GROUPS = 1000


def _build_monthly_sketches(
    transactions: DataFrame, key: str, sketch: Column
) -> DataFrame:
    return (
        transactions.groupBy(F.trunc("data", "month").alias("mes_ano"), key)
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .withColumn("mes_ano", month_key(F.col("mes_ano")))
    )


def id_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the non-empty ids per month and institution."""
    rows_with_id = transactions.filter(F.col("id") != "")
    return _build_monthly_sketches(
        rows_with_id, "instituicao", sketch=F.hll_sketch_agg("id", _HLL_BITS)
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct id counts from sketches: per month and institution, per month and overall.

    The overall estimate merges the monthly sketches, so no single task receives all the
    institution-level sketches.
    """
    merge_aggs = [
        F.sum("n_rows").alias("n_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    per_month = sketches.groupBy("mes_ano").agg(*merge_aggs)
    overall = per_month.agg(*merge_aggs).dropna(subset="n_rows")
    rollups = (
        sketches.withColumn("nivel", F.lit("inst_mes"))
        .unionByName(
            per_month.withColumn("nivel", F.lit("mes")), allowMissingColumns=True
        )
        .unionByName(
            overall.withColumn("nivel", F.lit("geral")), allowMissingColumns=True
        )
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "n_rows").alias("distinct_ids")
    return rollups.select("nivel", "mes_ano", "instituicao", "n_rows", estimate)


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per type and month. All-time rows have a null month."""
    sketch = F.kll_sketch_agg_double(F.col("valor").cast("double"), _KLL_SIZE)
    per_month = _build_monthly_sketches(
        transactions.dropna(subset="tipo"), "tipo", sketch=sketch
    )
    rollups = per_month.groupingSets(
        [["tipo", "mes_ano"], ["tipo"]], "tipo", "mes_ano"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    estimates = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in (50, 90, 99)
    )
    return rollups.select("tipo", "mes_ano", "n_rows", *estimates)


def frequent_amounts(transactions: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find frequent amounts, in cents, using a frequent-items sketch.

    Returns every amount whose share of rows is at least `min_support`, and none below half of it.
    The sketch is sized for an error under a quarter of `min_support`, so a threshold at three
    quarters of it satisfies both guarantees. The scan tasks' sketches are first merged in salted
    groups so that no single task receives them all.
    """
    top_k = int(2 / min_support)
    max_items_tracked = int(20 / min_support)
    sketch = F.expr(f"approx_top_k_accumulate(cents, {max_items_tracked})")
    merge_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_items = F.expr(f"approx_top_k_estimate({merge_sql}, {top_k})")
    return (
        transactions.select(
            cents(F.col("valor")).alias("cents"), salt(_MERGE_GROUPS).alias("part")
        )
        .groupBy("part")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .groupBy(F.lit("all"))
        .agg(top_items.alias("commonest"), F.sum("n_rows").alias("n_total"))
        .select(F.inline("commonest"), "n_total")
        .toDF("valor_centavos", "n_estimated", "n_total")
        .filter(F.col("n_estimated") >= F.col("n_total") * min_support * 0.75)
    )
