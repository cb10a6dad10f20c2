"""Dashboard views, each built from a report that is published as CSV and read back."""

from pyspark.sql import DataFrame, SparkSession

from centavo.operators import dashboard, reports
from centavo.operators.master import compute_subtotals
from centavo.plans.common import cast_decimals_to_double, read_history_transactions
from centavo.plans.common_sql import PAST_CTE, build_kpis_sql
from centavo.sources.publications import INSTITUTIONS, KPIS, read_by_header, read_report
from centavo.sources.scratch import create_scratch_folder
from centavo.sources.store import Store


def _label_sql(amount: str) -> str:
    cents = f"abs({amount}::DECIMAL(30, 2) * 100)::HUGEINT"
    sign = f"if({amount} < 0, '-', '')"
    return f"format('R$ {{}}{{:,}}.{{:02}}', {sign}, {cents} // 100, {cents} % 100)"


def dashboard_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the seven historical KPIs as text, with defaults for missing values."""
    report = reports.kpis(
        compute_subtotals(read_history_transactions(spark, data_dir), reports.KPI_KEYS)
    )
    snapshot = Store(spark, create_scratch_folder(spark, "reports")).commit(
        {KPIS: report}
    )
    return dashboard.build_kpi_cards(read_by_header(snapshot, KPIS))


DASHBOARD_KPI_CARDS_SQL = f"""
WITH {PAST_CTE}
SELECT (SELECT {_label_sql("sum(valor)")} FROM past) AS total_processado,
       qtd_total::VARCHAR AS qtd_total,
       replace(format('R$ {{:,.2f}}', media_geral), '-0.00', '0.00') AS media_geral,
       (SELECT {_label_sql("max(valor)")} FROM past) AS maior_transacao,
       (SELECT {_label_sql("min(valor)")} FROM past) AS menor_transacao,
       coalesce(hora_pico, 0) || ':00h' AS hora_pico,
       coalesce(tipo_mais_comum, 'N/A') AS tipo_mais_comum
FROM ({build_kpis_sql("past")})"""


def dashboard_institution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical totals per institution, with ranks and currency labels."""
    report = reports.institutions(
        compute_subtotals(read_history_transactions(spark, data_dir), ["instituicao"])
    )
    snapshot = Store(spark, create_scratch_folder(spark, "reports")).commit(
        {INSTITUTIONS: report}
    )
    return cast_decimals_to_double(
        dashboard.build_institution_table(read_report(snapshot, INSTITUTIONS))
    )


DASHBOARD_INSTITUTION_TABLE_SQL = f"""
WITH {PAST_CTE}
SELECT row_number() OVER (ORDER BY sum(valor) DESC, instituicao) AS posicao, instituicao,
       sum(valor)::DOUBLE AS soma_valor, {_label_sql("sum(valor)")} AS rotulo
FROM past WHERE instituicao IS NOT NULL GROUP BY instituicao"""
