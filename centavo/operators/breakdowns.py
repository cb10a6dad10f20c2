"""Breakdowns of the subtotals: drill-downs, shares and reconciliations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.aggregates import sum_where
from centavo.functions.amounts import safe_divide
from centavo.operators.master import MASTER_KEYS, merge_measure_aggs, compute_subtotals

_BREAKDOWNS = dict(zip(MASTER_KEYS, ("mes", "inst", "tipo", "hora")))


def cube(master: DataFrame) -> DataFrame:
    """Compute subtotals for all 16 key subsets. `nivel` has a 1 for each key in the subset."""
    level = F.concat(*((1 - F.grouping(key)).cast("string") for key in MASTER_KEYS))
    subtotals = master.cube(*MASTER_KEYS).agg(
        level.alias("nivel"), *merge_measure_aggs()
    )
    return subtotals.select("nivel", *master.columns)


def reconcile_breakdowns(master: DataFrame) -> DataFrame:
    """Return the totals and counts each breakdown includes, and those excluded by a null key."""
    breakdown_name = F.coalesce(
        *(F.when(F.grouping(key) == 0, label) for key, label in _BREAKDOWNS.items())
    )
    subtotals = master.groupingSets([[key] for key in MASTER_KEYS], *MASTER_KEYS).agg(
        breakdown_name.alias("breakdown"), *merge_measure_aggs()
    )
    has_key = F.greatest(*(F.col(key).isNotNull() for key in MASTER_KEYS))
    return subtotals.groupBy("breakdown").agg(
        F.count_if(has_key).alias("n_keys"),
        sum_where(has_key, "soma_valor").alias("total_in"),
        sum_where(has_key, "qtd_transacoes").alias("qtd_in"),
        sum_where(~has_key, "soma_valor").alias("total_out"),
        sum_where(~has_key, "qtd_transacoes").alias("qtd_out"),
    )


def compute_type_mix(transactions: DataFrame) -> DataFrame:
    """Compute each type's monthly count, total and share of both, excluding null types."""
    count = F.col("qtd_transacoes")
    total = F.col("soma_valor")
    month_window = Window.partitionBy("mes_ano")
    return compute_subtotals(
        transactions.dropna(subset="tipo"), ["mes_ano", "tipo"]
    ).select(
        "mes_ano",
        "tipo",
        count,
        total,
        safe_divide(count, F.sum(count).over(month_window)).alias("share_qtd"),
        safe_divide(total, F.sum(total).over(month_window)).alias("share_valor"),
    )


def build_weekday_hour_grid(transactions: DataFrame) -> DataFrame:
    """Return count, total and average amount for all 168 hours of the week. Monday is day 1."""
    keys = ["dia_semana", "hora_simples"]
    with_weekday = transactions.withColumn("dia_semana", F.weekday("data") + 1)
    subtotals = compute_subtotals(with_weekday, keys).filter(
        F.col("hora_simples").between(0, 23)
    )
    zero_grid = transactions.sparkSession.range(7 * 24, numPartitions=1).select(
        (F.col("id") / 24 + 1).cast("int").alias("dia_semana"),
        (F.col("id") % 24).cast("int").alias("hora_simples"),
        F.lit(0).alias("qtd_transacoes"),
        F.lit(0).alias("soma_valor"),
    )
    count = F.sum("qtd_transacoes")
    total = F.sum("soma_valor")
    return (
        subtotals.unionByName(zero_grid, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count.alias("qtd_transacoes"),
            total.alias("soma_valor"),
            safe_divide(total, count).alias("ticket_medio"),
        )
    )
