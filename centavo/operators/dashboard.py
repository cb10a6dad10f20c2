"""Formatting of the published reports for dashboard display."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.running import add_row_numbers
from centavo.functions.labels import format_currency, format_hour, round_to_cents
from centavo.schemas import KPI_REPORT


def build_kpi_cards(report: DataFrame) -> DataFrame:
    """Format the KPI report's first row as seven cards. Returns no rows if the report is empty.

    Metrics that are missing, null or cannot be cast default to 0, and the type to `N/A`.
    """

    def get_metric(name: str, default: object = 0) -> Column:
        data_type = KPI_REPORT[name].dataType
        raw_value = F.col(name) if name in report.columns else F.lit(None)
        return F.coalesce(raw_value.try_cast(data_type), F.lit(default).cast(data_type))

    return report.limit(1).select(
        format_currency(get_metric("total_processado")).alias("total_processado"),
        get_metric("qtd_total").cast("string").alias("qtd_total"),
        format_currency(round_to_cents(get_metric("media_geral"))).alias("media_geral"),
        format_currency(get_metric("maior_transacao")).alias("maior_transacao"),
        format_currency(get_metric("menor_transacao")).alias("menor_transacao"),
        format_hour(get_metric("hora_pico")).alias("hora_pico"),
        get_metric("tipo_mais_comum", "N/A").alias("tipo_mais_comum"),
    )


def build_institution_table(report: DataFrame) -> DataFrame:
    """Rank institutions from 1 by descending total and add the total as a currency label."""
    total = F.col("soma_valor")
    return add_row_numbers(report, [-total, "instituicao"], "posicao").select(
        "posicao", "instituicao", total, format_currency(total).alias("rotulo")
    )


def build_monthly_series(report: DataFrame) -> DataFrame:
    """Sort the monthly report by month for plotting."""
    return report.orderBy("mes_ano")
