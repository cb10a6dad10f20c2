"""KPI, monthly, institution and hourly reports.

Each report takes the master aggregate, or any subtotals that contain its grouping keys.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.amounts import safe_divide
from centavo.operators.master import merge_measure_aggs, roll_up

KPI_KEYS = ("tipo", "hora_simples")


class Reports(NamedTuple):
    """The four reports for one set of transactions."""

    kpis: DataFrame
    monthly: DataFrame
    institutions: DataFrame
    hourly: DataFrame


def build_all_reports(master: DataFrame) -> Reports:
    """Build all four reports from one master aggregate."""
    return Reports(kpis(master), monthly(master), institutions(master), hourly(master))


def kpis(master: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the seven KPIs, overall or per `by` group. Empty input returns no rows.

    Peak hour and most common type are chosen by transaction count, with ties broken by the
    smallest value. Each is null if its column has no non-null values.
    """
    return _select_kpis(_aggregate_kpi_inputs(master, by), by)


def compute_cumulative_kpis(master: DataFrame, date_col: str) -> DataFrame:
    """Compute cumulative KPIs up to and including each date in `date_col`.

    Cumulative counts never decrease, so the top key on any date is the one with the highest count
    seen so far, even if it has no row on that date. This avoids a cross join of dates and keys;
    the final window processes one row per calendar day.
    """
    cumulative_window = Window.orderBy(date_col)
    cumulative_inputs = _aggregate_kpi_inputs(
        master, [date_col], counted_up_to=date_col
    ).withColumns(
        {
            "total": F.sum("total").over(cumulative_window),
            "count": F.sum("count").over(cumulative_window),
            "largest": F.max("largest").over(cumulative_window),
            "smallest": F.min("smallest").over(cumulative_window),
            "hour_leader": F.min("hour_leader").over(cumulative_window),
            "type_leader": F.min("type_leader").over(cumulative_window),
        }
    )
    return _select_kpis(cumulative_inputs, [date_col])


def _aggregate_kpi_inputs(
    master: DataFrame, by: Sequence[str], counted_up_to: str | None = None
) -> DataFrame:
    """Compute each group's totals and most frequent hour and type in one grouping sets pass."""
    counts = (
        master.groupingSets([[*by, "hora_simples"], [*by, "tipo"]], *by, *KPI_KEYS)
        .agg((F.grouping("tipo") == 1).alias("per_hour"), *merge_measure_aggs())
        .withColumn("votes", F.col("qtd_transacoes"))
    )
    if counted_up_to:
        cumulative_window = Window.partitionBy("per_hour", *KPI_KEYS).orderBy(
            counted_up_to
        )
        counts = counts.withColumn("votes", F.sum("votes").over(cumulative_window))

    def get_hourly_measure(measure: str) -> Column:
        return F.when(F.col("per_hour"), F.col(measure))

    def get_most_frequent(key: str) -> Column:
        sort_key = F.struct((-F.col("votes")).alias("deficit"), F.col(key).alias("key"))
        return F.min(F.when(F.col(key).isNotNull(), sort_key))

    return counts.groupBy(*by).agg(
        F.sum(get_hourly_measure("soma_valor")).alias("total"),
        F.sum(get_hourly_measure("qtd_transacoes")).alias("count"),
        F.max("max_valor").alias("largest"),
        F.min("min_valor").alias("smallest"),
        get_most_frequent("hora_simples").alias("hour_leader"),
        get_most_frequent("tipo").alias("type_leader"),
    )


def _select_kpis(kpi_inputs: DataFrame, by: Sequence[str]) -> DataFrame:
    total, count = F.col("total"), F.col("count")
    return kpi_inputs.filter(count.isNotNull()).select(
        *by,
        total.alias("total_processado"),
        count.alias("qtd_total"),
        F.coalesce(safe_divide(total, count), F.lit(0.0)).alias("media_geral"),
        F.col("largest").alias("maior_transacao"),
        F.col("smallest").alias("menor_transacao"),
        F.col("hour_leader.key").alias("hora_pico"),
        F.col("type_leader.key").alias("tipo_mais_comum"),
    )


def monthly(master: DataFrame) -> DataFrame:
    """Compute the total, count and average transaction amount per month, sorted by month."""
    total = F.sum("soma_valor")
    count = F.sum("qtd_transacoes")
    return (
        master.groupBy("mes_ano")
        .agg(
            total.alias("total_mes"),
            count.alias("qtd_mes"),
            safe_divide(total, count).alias("ticket_medio_mes"),
        )
        .orderBy("mes_ano")
    )


def institutions(master: DataFrame) -> DataFrame:
    """Compute the total per non-null institution, sorted by total descending, then by name."""
    return (
        roll_up(master.dropna(subset="instituicao"), ["instituicao"])
        .select("instituicao", "soma_valor")
        .orderBy(F.desc("soma_valor"), "instituicao")
    )


def hourly(master: DataFrame) -> DataFrame:
    """Compute the count and total per non-null hour of day across all dates, sorted by hour."""
    return (
        roll_up(master.dropna(subset="hora_simples"), ["hora_simples"])
        .select("hora_simples", "qtd_transacoes", "soma_valor")
        .orderBy("hora_simples")
    )


def union_reports(reports: Reports) -> DataFrame:
    """Union all four reports, with the report name in `relatorio` and the row key in `chave`."""
    columns = [
        "chave",
        "total",
        "qtd",
        "media",
        "maior",
        "menor",
        "hora_pico",
        "tipo_mais_comum",
    ]
    hourly_df = reports.hourly.withColumn(
        "hora_simples", F.col("hora_simples").cast("string")
    )
    reports_by_name = {
        "kpis": reports.kpis.toDF(*columns[1:]),
        "mes": reports.monthly.toDF("chave", "total", "qtd", "media"),
        "inst": reports.institutions.toDF("chave", "total"),
        "hora": hourly_df.toDF("chave", "qtd", "total"),
    }
    labeled = (
        df.withColumn("relatorio", F.lit(name)) for name, df in reports_by_name.items()
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )
    return unioned.select("relatorio", *columns)
