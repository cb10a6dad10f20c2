"""Transaction trends over time for each institution."""

from pyspark.sql import DataFrame, SparkSession

from centavo.operators import trends
from centavo.plans.common import cast_decimals_to_double, read_history_transactions
from centavo.plans.common_sql import IS_CLOCK_TIME, PAST_CTE

_MONTHS_CTE = """
months AS (
    SELECT instituicao, mes_ano, date_trunc('month', data) AS first_day, sum(valor) AS total
    FROM past WHERE instituicao IS NOT NULL GROUP BY ALL
)"""

_DAYS_CTE = """
days AS (
    SELECT instituicao, data, sum(valor) AS total, count(id) AS qtd, count(*) AS n_rows
    FROM past WHERE instituicao IS NOT NULL GROUP BY ALL
)"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each institution's monthly total, MoM and YoY growth, and year-to-date total."""
    return cast_decimals_to_double(
        trends.monthly_growth(read_history_transactions(spark, data_dir))
    )


MONTHLY_GROWTH_SQL = f"""
WITH {PAST_CTE}, {_MONTHS_CTE}
SELECT m.instituicao, m.mes_ano, m.total::DOUBLE AS total_mes,
       (m.total - p.total)::DOUBLE / nullif(abs(p.total), 0)::DOUBLE AS growth_month,
       (m.total - y.total)::DOUBLE / nullif(abs(y.total), 0)::DOUBLE AS growth_year,
       sum(m.total) OVER (
           PARTITION BY m.instituicao, year(m.first_day) ORDER BY m.first_day
       )::DOUBLE AS year_to_date
FROM months m
LEFT JOIN months p ON p.instituicao = m.instituicao AND p.first_day + INTERVAL 1 MONTH = m.first_day
LEFT JOIN months y ON y.instituicao = m.instituicao AND y.first_day + INTERVAL 1 YEAR = m.first_day
"""


def institution_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutions within each month, with market share and month-over-month rank change."""
    return cast_decimals_to_double(
        trends.compute_monthly_rank(read_history_transactions(spark, data_dir))
    )


INSTITUTION_MONTHLY_RANK_SQL = f"""
WITH {PAST_CTE}, {_MONTHS_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY mes_ano ORDER BY total DESC) AS posicao,
           sum(total) OVER (PARTITION BY mes_ano) AS market
    FROM months
)
SELECT m.mes_ano, m.instituicao, m.total::DOUBLE AS soma_valor, m.posicao,
       m.total::DOUBLE / nullif(m.market, 0)::DOUBLE AS share,
       p.posicao - m.posicao AS places_gained
FROM ranked m
LEFT JOIN ranked p ON p.instituicao = m.instituicao AND p.first_day + INTERVAL 1 MONTH = m.first_day
"""


def daily_moving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per institution with a trailing seven-day total, count and average."""
    return cast_decimals_to_double(
        trends.compute_moving_totals(read_history_transactions(spark, data_dir))
    )


DAILY_MOVING_TOTALS_SQL = f"""
WITH {PAST_CTE}, {_DAYS_CTE}
SELECT d.instituicao, d.data, d.total::DOUBLE AS total_dia, d.qtd AS qtd_dia,
       sum(w.total)::DOUBLE AS total_7d, sum(w.qtd)::BIGINT AS qtd_7d,
       total_7d / nullif(qtd_7d, 0) AS ticket_7d
FROM days d JOIN days w ON w.instituicao = d.instituicao AND d.data - w.data BETWEEN 0 AND 6
GROUP BY d.instituicao, d.data, d.total, d.qtd"""


def running_institution_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its institution's running total and count."""
    return cast_decimals_to_double(
        trends.compute_running_totals(read_history_transactions(spark, data_dir))
    )


RUNNING_INSTITUTION_TOTAL_SQL = f"""
WITH {PAST_CTE}
SELECT instituicao, data, id, valor::DOUBLE AS valor,
       (sum(past.valor) OVER so_far)::DOUBLE AS running_total, count(id) OVER so_far AS running_qtd
FROM past WHERE instituicao IS NOT NULL
WINDOW so_far AS (PARTITION BY instituicao ORDER BY data, id NULLS LAST)"""


def peak_rolling_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute rolling window with the most transactions for each institution."""
    return cast_decimals_to_double(
        trends.find_peak_windows(read_history_transactions(spark, data_dir))
    )


PEAK_ROLLING_HOUR_SQL = f"""
WITH {PAST_CTE},
timed AS (
    SELECT instituicao, valor,
           data + to_minutes(hora_simples * 60 + split_part(hora_completa, ':', 2)::INTEGER)
               AS span_start
    FROM past WHERE instituicao IS NOT NULL AND {IS_CLOCK_TIME}
),
spans AS (
    SELECT instituicao, span_start, count(*) OVER span AS n_rows,
           (sum(valor) OVER span)::DOUBLE AS soma_valor
    FROM timed
    WINDOW span AS (PARTITION BY instituicao ORDER BY span_start
                    RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTES FOLLOWING)
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY instituicao ORDER BY n_rows DESC, span_start) = 1"""


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an institution's volume exceeds three times its baseline for that weekday."""
    return trends.find_volume_spikes(read_history_transactions(spark, data_dir))


DAILY_VOLUME_SPIKES_SQL = f"""
WITH {PAST_CTE}, {_DAYS_CTE}
SELECT d.instituicao, d.data, d.n_rows, coalesce(sum(e.n_rows), 0) / 8 AS baseline
FROM days d
LEFT JOIN days e
    ON e.instituicao = d.instituicao AND d.data - e.data IN (7, 14, 21, 28, 35, 42, 49, 56)
WHERE d.data - (SELECT min(data) FROM past) >= 56
GROUP BY d.instituicao, d.data, d.n_rows
HAVING d.n_rows >= 5 AND d.n_rows > 3 * baseline"""
