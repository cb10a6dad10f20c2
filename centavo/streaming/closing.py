"""Streaming aggregates finalized as arrival time advances: daily totals and sessions.

Lines must be in arrival order across batches. Only open days and sessions are kept as state,
and finalized results are appended exactly once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centavo.distributed.materialize import materialize
from centavo.functions.dates import add_minutes
from centavo.operators.parsing import get_valid_feed_transactions
from centavo.schemas import (
    DATE,
    HISTORY_COLUMNS,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    TOTAL,
    struct,
)
from centavo.sources.store import Table
from centavo.streaming.runner import DEFAULT_INTERVAL, Batch, start_batch_commits

_DAY_SCHEMA = struct(
    data=DATE, instituicao=STRING, qtd_transacoes=LONG, soma_valor=TOTAL
)
OPEN_DAYS = Table("open_days", _DAY_SCHEMA)
CLOSED_DAYS = Table("closed_days", _DAY_SCHEMA, appended=True)
LATE_LINES = Table(
    "late_lines",
    struct(msg_id=LONG, received_at=TIMESTAMP_NTZ, **HISTORY_COLUMNS),
    appended=True,
)

_SESSION_SCHEMA = struct(
    instituicao=STRING,
    first_at=TIMESTAMP_NTZ,
    last_at=TIMESTAMP_NTZ,
    qtd_transacoes=LONG,
    soma_valor=TOTAL,
)
OPEN_SESSIONS = Table("open_sessions", _SESSION_SCHEMA)
ENDED_SESSIONS = Table("ended_sessions", _SESSION_SCHEMA, appended=True)


def start_daily_close(
    lines: DataFrame,
    folder: str,
    every: str | None = DEFAULT_INTERVAL,
    grace_hours: int = 24,
) -> StreamingQuery:
    """Append each date's totals per institution to `CLOSED_DAYS` once its grace period is over.

    A date's cutoff is `grace_hours` after it ends. It closes as soon as any line, valid or not,
    arrives at or after the cutoff. Valid lines for a closed date go to `LATE_LINES`.
    """

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        previous_watermark, watermark = batch.clock("received_at")
        closes_at = add_minutes(F.col("data"), (24 + grace_hours) * 60)
        is_on_time = F.greatest("received_at", previous_watermark) < closes_at
        transactions = batch.keep(
            LATE_LINES.conform(get_valid_feed_transactions(batch.rows))
        )
        accepted = transactions.filter(is_on_time).select(
            "data", "instituicao", F.lit(1), "valor"
        )
        daily_totals = materialize(
            batch.before.read(OPEN_DAYS)
            .union(accepted)
            .groupBy("data", "instituicao")
            .agg(
                *(F.sum(name).alias(name) for name in ("qtd_transacoes", "soma_valor"))
            )
        )
        return {
            OPEN_DAYS: daily_totals.filter(closes_at > watermark),
            CLOSED_DAYS: daily_totals.filter(closes_at <= watermark),
            LATE_LINES: transactions.filter(~is_on_time),
        }

    return start_batch_commits(lines, folder, process_batch, every)


def start_sessions(
    lines: DataFrame,
    folder: str,
    every: str | None = DEFAULT_INTERVAL,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Sessionize each institution's valid lines, splitting on gaps longer than `gap_minutes`.

    Sessions move from `OPEN_SESSIONS` to `ENDED_SESSIONS` when no further line can extend them.
    Lines are pre-aggregated into tumbling windows of `gap_minutes`, which cannot span two
    sessions, so only one row per window is sorted regardless of the institution's volume.
    """

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        _, watermark = batch.clock("received_at")
        window_totals = (
            get_valid_feed_transactions(batch.rows)
            .groupBy("instituicao", F.window("received_at", f"{gap_minutes} minutes"))
            .agg(
                F.min("received_at"), F.max("received_at"), F.count("*"), F.sum("valor")
            )
            .dropna(subset="instituicao")
            .drop("window")
        )
        partial_sessions = batch.before.read(OPEN_SESSIONS).union(window_totals)
        sessions = materialize(_merge_sessions(partial_sessions, gap_minutes))
        has_ended = add_minutes(F.col("last_at"), gap_minutes) < watermark
        return {
            OPEN_SESSIONS: sessions.filter(~has_ended),
            ENDED_SESSIONS: sessions.filter(has_ended),
        }

    return start_batch_commits(lines, folder, process_batch, every)


def _merge_sessions(partial_sessions: DataFrame, gap_minutes: int) -> DataFrame:
    window_spec = Window.partitionBy("instituicao").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_at") > add_minutes(previous_end, gap_minutes)
    return (
        partial_sessions.withColumn("after_silence", is_new_session)
        .withColumn("session", F.count_if("after_silence").over(window_spec))
        .groupBy("instituicao", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("qtd_transacoes").alias("qtd_transacoes"),
            F.sum("soma_valor").alias("soma_valor"),
        )
    )
