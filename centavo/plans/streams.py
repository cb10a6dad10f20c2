"""Additional streaming jobs, run on the replayed feed and stopped after each replay batch."""

from pyspark.sql import DataFrame, SparkSession

from centavo import schemas
from centavo.models.anomalies import AnomalyModel
from centavo.plans.common import (
    cast_decimals_to_double,
    read_landed_lines,
    read_history_transactions,
    replay_feed,
)
from centavo.plans.common_sql import (
    DELIVERED_CTE,
    IS_CLOCK_TIME,
    PAST_CTE,
    RECEIVED_CTE,
    build_monthly_sql,
)
from centavo.sources import feed, tables
from centavo.sources.replay import Replay
from centavo.sources.scratch import create_scratch_folder
from centavo.sources.store import Snapshot, open_snapshot
from centavo.streaming import (
    alerts,
    closing,
    confirmation,
    ingest,
    monthly,
    versions,
    windows,
)


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid feed line to a typed table exactly once and return the table."""
    snapshot = replay_feed(spark, data_dir, ingest.start_ingest)
    return cast_decimals_to_double(ingest.read_ingested(spark, snapshot.root))


STREAM_INGEST_LINES_SQL = f"""
WITH {RECEIVED_CTE}
SELECT msg_id, received_at, id, valor::DOUBLE AS valor, data, hora_completa, instituicao, tipo,
       mes_ano, hora_simples
FROM received"""


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each feed transaction with its validity period (SCD Type 2)."""
    snapshot = replay_feed(spark, data_dir, versions.start_version_history)
    return cast_decimals_to_double(versions.read_versions(snapshot))


TRANSACTION_VERSION_HISTORY_SQL = f"""
WITH {RECEIVED_CTE}, changes AS (
    SELECT *, (valor, data, hora_completa, instituicao, tipo) AS content
    FROM received WHERE id NOT IN ('', '0')
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY id ORDER BY received_at, msg_id)
)
SELECT id, row_number() OVER arrival AS version_no, msg_id, valor::DOUBLE AS valor, data,
       hora_completa, instituicao, tipo, received_at AS valid_from,
       lead(received_at) OVER arrival AS valid_to
FROM changes
WINDOW arrival AS (PARTITION BY id ORDER BY received_at, msg_id)"""


def stream_dedup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming monthly report, deduplicating lines that the sender resends."""
    snapshot = replay_feed(spark, data_dir, monthly.start_distinct_monthly)
    return cast_decimals_to_double(snapshot.read(monthly.DISTINCT_MONTHLY))


STREAM_DEDUP_MONTHLY_SQL = f"""
WITH {RECEIVED_CTE} {build_monthly_sql("(SELECT DISTINCT value, id, valor, mes_ano FROM received)")}"""


def stream_approx_median_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a running median and 95th percentile per month without storing every amount."""
    snapshot = replay_feed(spark, data_dir, monthly.start_monthly_quantiles)
    return snapshot.read(monthly.MONTHLY_QUANTILES)


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per hourly tumbling window and type, updating them as late data arrives."""
    snapshot = replay_feed(spark, data_dir, windows.start_hourly_windows)
    return cast_decimals_to_double(snapshot.read(windows.HOURLY_WINDOWS).drop("day"))


STREAM_HOURLY_WINDOWS_SQL = f"""
WITH {RECEIVED_CTE}
SELECT data + to_hours(hora_simples) AS window_start, tipo, count(*) AS qtd_transacoes,
       sum(valor)::DOUBLE AS soma_valor, max(valor)::DOUBLE AS max_valor,
       min(valor)::DOUBLE AS min_valor
FROM received WHERE {IS_CLOCK_TIME} GROUP BY ALL"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed throughput and rejection rate over one-hour sliding windows of arrival time."""
    return replay_feed(spark, data_dir, windows.start_feed_health).read(
        windows.FEED_HEALTH
    )


STREAM_FEED_HEALTH_SQL = f"""
WITH {RECEIVED_CTE}
SELECT time_bucket(INTERVAL 15 MINUTES, received_at) - to_minutes(back) AS window_start,
       count(*) AS n_lines, count(*) FILTER (valor IS NULL OR data IS NULL) AS n_rejected,
       n_rejected / n_lines AS reject_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM feed) GROUP BY window_start"""


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final daily totals per institution, published after a one-day grace period."""
    snapshot = replay_feed(spark, data_dir, closing.start_daily_close)
    return cast_decimals_to_double(snapshot.read(closing.CLOSED_DAYS))


STREAM_DAILY_CLOSE_SQL = f"""
WITH {RECEIVED_CTE}
SELECT data, instituicao, count(*) AS qtd_transacoes, sum(valor)::DOUBLE AS soma_valor
FROM received
WHERE received_at < data + INTERVAL 48 HOURS
  AND data + INTERVAL 48 HOURS <= (SELECT max(received_at) FROM feed_lines)
GROUP BY data, instituicao"""


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late transactions excluded from the daily close because their date had closed."""
    snapshot = replay_feed(spark, data_dir, closing.start_daily_close)
    return cast_decimals_to_double(snapshot.read(closing.LATE_LINES))


STREAM_LATE_LINES_SQL = f"""
WITH {RECEIVED_CTE}
SELECT msg_id, received_at, id, valor::DOUBLE AS valor, data, hora_completa, instituicao, tipo
FROM received WHERE received_at >= data + INTERVAL 48 HOURS"""


def stream_institution_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each institution's feed activity and return both ended and open sessions."""
    snapshot = replay_feed(spark, data_dir, closing.start_sessions)
    return cast_decimals_to_double(
        snapshot.read(closing.ENDED_SESSIONS).union(
            snapshot.read(closing.OPEN_SESSIONS)
        )
    )


STREAM_INSTITUTION_SESSIONS_SQL = f"""
WITH {RECEIVED_CTE},
spaced AS (
    SELECT *, lag(received_at) OVER (PARTITION BY instituicao ORDER BY received_at) AS previous_at
    FROM received WHERE instituicao IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (received_at > previous_at + INTERVAL 30 MINUTES)
                  OVER (PARTITION BY instituicao ORDER BY received_at) AS session_no
    FROM spaced
)
SELECT instituicao, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) AS qtd_transacoes, sum(valor)::DOUBLE AS soma_valor
FROM numbered GROUP BY instituicao, session_no"""


def stream_new_maximum_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each line that sets a new maximum amount for its institution."""
    snapshot = replay_feed(spark, data_dir, alerts.start_new_maximum_alerts)
    return cast_decimals_to_double(snapshot.read(alerts.NEW_MAXIMA))


STREAM_NEW_MAXIMUM_ALERTS_SQL = f"""
WITH {RECEIVED_CTE},
compared AS (
    SELECT *, max(valor) OVER (PARTITION BY instituicao ORDER BY received_at, msg_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM received WHERE instituicao IS NOT NULL
)
SELECT msg_id, received_at, id, instituicao, valor::DOUBLE AS valor, earlier::DOUBLE AS previous_max
FROM compared WHERE earlier IS NULL OR compared.valor > earlier"""


def stream_above_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each amount above the historical 99th percentile for its institution and type."""
    thresholds = alerts.compute_history_thresholds(
        read_history_transactions(spark, data_dir)
    )
    snapshot = replay_feed(
        spark, data_dir, alerts.start_above_history_alerts, thresholds=thresholds
    )
    return cast_decimals_to_double(snapshot.read(alerts.ABOVE_HISTORY))


STREAM_ABOVE_HISTORY_ALERTS_SQL = f"""
WITH {PAST_CTE}, {RECEIVED_CTE},
limits AS (
    SELECT instituicao, tipo, list(valor ORDER BY valor)[(99 * count(*) + 99) // 100] AS p99
    FROM past GROUP BY instituicao, tipo
)
SELECT msg_id, id, instituicao, tipo, valor::DOUBLE AS valor, p99::DOUBLE AS threshold
FROM received JOIN limits USING (instituicao, tipo) WHERE received.valor > p99"""


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each line whose anomaly score exceeds the historical 99.9th percentile."""
    model = AnomalyModel(read_history_transactions(spark, data_dir))
    start_job = alerts.start_anomaly_alerts
    snapshot = replay_feed(
        spark, data_dir, start_job, model=model, threshold=model.threshold()
    )
    return cast_decimals_to_double(snapshot.read(alerts.ANOMALIES))


def _run_confirmation_job(spark: SparkSession, data_dir: str) -> Snapshot:
    """Replay the feed and files together through the confirmation job and return its snapshot."""
    feed_lines = tables.feed_lines(spark, data_dir)
    file_lines = read_landed_lines(spark, data_dir).select(*schemas.LANDED_LINES.names)

    replay = Replay(feed_lines, "received_at")
    feed_stream = feed.stream_received_lines(
        spark, replay.parquet(feed_lines, "received_at")
    )
    file_stream = feed.stream_landed_lines(
        spark, replay.parquet(file_lines, "landed_at")
    )
    job_dir = create_scratch_folder(spark, "job")
    replay.run(
        lambda: confirmation.start_confirmation(feed_stream, file_stream, job_dir, None)
    )
    return open_snapshot(spark, job_dir)


def stream_confirm_by_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed lines confirmed by a delivered file within three days, with the matching file."""
    return confirmation.confirmed_lines(_run_confirmation_job(spark, data_dir))


STREAM_CONFIRM_BY_FILES_SQL = f"""
WITH {RECEIVED_CTE}, {DELIVERED_CTE}
SELECT msg_id, id, received_at, file_id, landed_at
FROM feed_fields JOIN record_fields USING (id) JOIN csv_files USING (file_id)
WHERE line_no <> 1 AND regexp_full_match(id, '[0-9]*[1-9][0-9]*')
  AND landed_at BETWEEN received_at AND received_at + INTERVAL 72 HOURS
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY landed_at, file_id) = 1"""


def stream_overdue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed lines whose three-day confirmation window expired without a matching file.

    The watermark is the latest file landing time, or the latest feed arrival time minus a
    one-day grace period if that is later.
    """
    return confirmation.overdue_lines(_run_confirmation_job(spark, data_dir))


STREAM_OVERDUE_LINES_SQL = f"""
WITH {RECEIVED_CTE}
SELECT msg_id, id, received_at
FROM feed_fields ANTI JOIN ({STREAM_CONFIRM_BY_FILES_SQL}) USING (msg_id)
WHERE regexp_full_match(id, '[0-9]*[1-9][0-9]*')
  AND received_at + INTERVAL 72 HOURS < greatest(
      (SELECT max(landed_at) FROM csv_files JOIN csv_lines USING (file_id) WHERE line_no <> 1),
      (SELECT max(received_at) - INTERVAL 24 HOURS FROM feed_lines)
  )"""
