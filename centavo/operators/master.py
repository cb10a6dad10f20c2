"""The master aggregate: subtotals by month, institution, type and hour.

Its four measures can be merged, so every report derives from it and new data can be added to it
without reading the old transactions again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import month_key

MASTER_KEYS = ("mes_ano", "instituicao", "tipo", "hora_simples")


def measure_aggs() -> list[Column]:
    """Sum, count and extremes of transactions. Only those with a non-null id are counted."""
    return [
        F.sum("valor").alias("soma_valor"),
        F.count("id").alias("qtd_transacoes"),
        F.max("valor").alias("max_valor"),
        F.min("valor").alias("min_valor"),
    ]


def merge_measure_aggs() -> list[Column]:
    """The same four measures, computed from subtotals."""
    return [
        F.sum("soma_valor").alias("soma_valor"),
        F.sum("qtd_transacoes").alias("qtd_transacoes"),
        F.max("max_valor").alias("max_valor"),
        F.min("min_valor").alias("min_valor"),
    ]


def compute_subtotals(
    transactions: DataFrame, keys: Sequence[str] = MASTER_KEYS
) -> DataFrame:
    """The measures of valid transactions by `keys`, batch or stream. Null keys form groups.

    Pass only the keys that a single report needs, and the other columns are never read.
    """
    if "mes_ano" not in keys:
        return transactions.groupBy(*keys).agg(*measure_aggs())
    # Months are grouped as dates and written out once per group, not once per row.
    by_date = transactions.withColumn("mes_ano", F.trunc("data", "month"))
    groups = by_date.groupBy(*keys).agg(*measure_aggs())
    return groups.withColumn("mes_ano", month_key(F.col("mes_ano")))


def roll_up(master: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Coarser subtotals from finer ones."""
    return master.groupBy(*keys).agg(*merge_measure_aggs())


def merge_masters(stored: DataFrame, added: DataFrame) -> DataFrame:
    """One master that covers the transactions of two."""
    return roll_up(stored.unionByName(added), MASTER_KEYS)
