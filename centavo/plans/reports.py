"""The master aggregate of the history, the four reports, and further breakdowns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.operators import breakdowns, reports
from centavo.operators.master import compute_subtotals
from centavo.plans.common import (
    cast_decimals_to_double,
    read_history_transactions,
    read_feed_transactions,
)
from centavo.plans.common_sql import (
    MEASURES,
    PAST_CTE,
    RECEIVED_CTE,
    build_kpis_sql,
    build_master_sql,
    build_monthly_sql,
)


def master_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sum, count, min and max by month, institution, type and hour."""
    return cast_decimals_to_double(
        compute_subtotals(read_history_transactions(spark, data_dir))
    )


MASTER_AGGREGATE_SQL = f"WITH {PAST_CTE} {build_master_sql('past')}"


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, count, average ticket, max and min amount, peak hour and most common type."""
    return cast_decimals_to_double(
        reports.kpis(
            compute_subtotals(
                read_history_transactions(spark, data_dir), reports.KPI_KEYS
            )
        )
    )


KPI_SUMMARY_SQL = f"WITH {PAST_CTE} {build_kpis_sql('past')}"


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, count and average ticket per month, in ascending month order."""
    return cast_decimals_to_double(
        reports.monthly(
            compute_subtotals(read_history_transactions(spark, data_dir), ["mes_ano"])
        )
    )


MONTHLY_REPORT_SQL = f"WITH {PAST_CTE} {build_monthly_sql('past')} ORDER BY mes_ano"


def institution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all institutions by total amount, descending."""
    totals = compute_subtotals(
        read_history_transactions(spark, data_dir), ["instituicao"]
    )
    return cast_decimals_to_double(reports.institutions(totals))


INSTITUTION_RANKING_SQL = f"""
WITH {PAST_CTE}
SELECT instituicao, sum(valor)::DOUBLE AS soma_valor
FROM past WHERE instituicao IS NOT NULL GROUP BY instituicao
ORDER BY sum(valor) DESC, instituicao"""


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and total per hour of day, in ascending hour order."""
    totals = compute_subtotals(
        read_history_transactions(spark, data_dir), ["hora_simples"]
    )
    return cast_decimals_to_double(reports.hourly(totals))


HOURLY_DISTRIBUTION_SQL = f"""
WITH {PAST_CTE}
SELECT hora_simples, count(id) AS qtd_transacoes, sum(valor)::DOUBLE AS soma_valor
FROM past WHERE hora_simples IS NOT NULL GROUP BY hora_simples ORDER BY hora_simples"""


def report_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each breakdown with the grand totals by accounting for rows with a null key."""
    return cast_decimals_to_double(
        breakdowns.reconcile_breakdowns(
            compute_subtotals(read_history_transactions(spark, data_dir))
        )
    )


REPORT_TIE_OUT_SQL = f"""
WITH {PAST_CTE},
keyed AS (
    SELECT id, valor, unnest(['mes', 'inst', 'tipo', 'hora']) AS breakdown,
           unnest([mes_ano, instituicao, tipo, hora_simples::VARCHAR]) AS k
    FROM past
)
SELECT breakdown, count(DISTINCT k) AS n_keys,
       coalesce(sum(valor) FILTER (k IS NOT NULL), 0)::DOUBLE AS total_in,
       count(id) FILTER (k IS NOT NULL) AS qtd_in,
       coalesce(sum(valor) FILTER (k IS NULL), 0)::DOUBLE AS total_out,
       count(id) FILTER (k IS NULL) AS qtd_out
FROM keyed GROUP BY breakdown"""


def kpis_by_institution_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven KPIs for each institution and month."""
    transactions = read_history_transactions(spark, data_dir).dropna(
        subset="instituicao"
    )
    return cast_decimals_to_double(
        reports.kpis(compute_subtotals(transactions), by=["instituicao", "mes_ano"])
    )


KPIS_BY_INSTITUTION_MONTH_SQL = f"""
WITH {PAST_CTE}
SELECT *
FROM (SELECT DISTINCT instituicao, mes_ano FROM past WHERE instituicao IS NOT NULL) cell,
     LATERAL (
         WITH own AS (FROM past WHERE instituicao = cell.instituicao AND mes_ano = cell.mes_ano)
         {build_kpis_sql("own")}
     )"""


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative KPIs as of the end of each day on which a valid line arrived."""
    feed_transactions = read_feed_transactions(spark, data_dir).withColumn(
        "dia", F.to_date("received_at")
    )
    return cast_decimals_to_double(
        reports.compute_cumulative_kpis(
            compute_subtotals(feed_transactions, ["dia", *reports.KPI_KEYS]), "dia"
        )
    )


KPI_HISTORY_SQL = f"""
WITH {RECEIVED_CTE}
SELECT *
FROM (SELECT DISTINCT received_at::DATE AS dia FROM received) days,
     LATERAL ({build_kpis_sql("(FROM received WHERE received_at::DATE <= days.dia)")})"""


def report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of subtotals over month, institution, type and hour for drill-down."""
    return cast_decimals_to_double(
        breakdowns.cube(compute_subtotals(read_history_transactions(spark, data_dir)))
    )


REPORT_CUBE_SQL = f"""
WITH {PAST_CTE}
SELECT lpad(bin(15 - grouping(mes_ano, instituicao, tipo, hora_simples)), 4, '0') AS nivel,
       mes_ano, instituicao, tipo, hora_simples, {MEASURES}
FROM past GROUP BY CUBE (mes_ano, instituicao, tipo, hora_simples) HAVING count(*) > 0"""


def type_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction type's share of the monthly count and amount."""
    return cast_decimals_to_double(
        breakdowns.compute_type_mix(read_history_transactions(spark, data_dir))
    )


TYPE_MIX_BY_MONTH_SQL = f"""
WITH {PAST_CTE}
SELECT mes_ano, tipo, count(id) AS qtd_transacoes, sum(valor)::DOUBLE AS soma_valor,
       count(id) / nullif(sum(count(id)) OVER same_month, 0)::DOUBLE AS share_qtd,
       soma_valor / nullif(sum(sum(valor)) OVER same_month, 0)::DOUBLE AS share_valor
FROM past WHERE tipo IS NOT NULL GROUP BY mes_ano, tipo
WINDOW same_month AS (PARTITION BY mes_ano)"""


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, total and average ticket for each of the week's 168 hours."""
    return cast_decimals_to_double(
        breakdowns.build_weekday_hour_grid(read_history_transactions(spark, data_dir))
    )


WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH {PAST_CTE},
grid AS (SELECT (n // 24 + 1)::INT AS dia_semana, (n % 24)::INT AS hora FROM range(168) t(n))
SELECT dia_semana, hora AS hora_simples, count(id) AS qtd_transacoes,
       coalesce(sum(valor), 0)::DOUBLE AS soma_valor,
       soma_valor / nullif(qtd_transacoes, 0) AS ticket_medio
FROM grid LEFT JOIN past ON isodow(data) = dia_semana AND past.hora_simples = hora
GROUP BY dia_semana, hora"""
