"""Streaming window aggregations. State grows with the time range covered, not input volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centavo.functions.dates import minute_of_day, add_minutes
from centavo.operators.master import compute_subtotals
from centavo.operators.parsing import get_valid_feed_transactions, is_valid, parse_feed
from centavo.schemas import AMOUNT, DOUBLE, LONG, TIMESTAMP_NTZ, STRING, TOTAL, struct
from centavo.sources.store import Patch, Table
from centavo.streaming.runner import (
    DEFAULT_INTERVAL,
    Batch,
    Changes,
    start_batch_commits,
    start_batch_overwrites,
)
from centavo.streaming.state import use_small_state_conf

HOURLY_WINDOWS = Table(
    "hourly_windows",
    struct(
        window_start=TIMESTAMP_NTZ,
        tipo=STRING,
        qtd_transacoes=LONG,
        soma_valor=TOTAL,
        max_valor=AMOUNT,
        min_valor=AMOUNT,
        day=STRING,
    ),
    section="day",
)
FEED_HEALTH = Table(
    "feed_health",
    struct(
        window_start=TIMESTAMP_NTZ, n_lines=LONG, n_rejected=LONG, reject_rate=DOUBLE
    ),
)


def start_hourly_windows(
    lines: DataFrame, folder: str, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain `HOURLY_WINDOWS`: totals by type and hour of the transaction's event time.

    Lines without a valid time of day are excluded, but late data is never dropped. Each batch
    emits only the windows it updated, and only the affected daily partitions are rewritten.
    """
    keys = HOURLY_WINDOWS.schema.names[:2]
    measures = HOURLY_WINDOWS.schema.names[2:-1]
    windowed_df = (
        get_valid_feed_transactions(lines)
        .filter(minute_of_day(F.col("hora_completa")).isNotNull())
        .withColumn(
            "window_start", add_minutes(F.col("data"), F.col("hora_simples") * 60)
        )
    )

    def upsert(batch: Batch) -> Changes:
        date = F.col("window_start").cast("date")
        updates_df = batch.keep(batch.rows.withColumn("day", date.cast(STRING)))
        days = [day for (day,) in updates_df.select("day").distinct().collect()]
        versions_df = batch.before.read(HOURLY_WINDOWS, days).unionByName(updates_df)
        # The count is the first struct field and only increases, so max picks the latest row.
        latest_df = versions_df.groupBy("day", *keys).agg(
            F.max(F.struct(*measures)).alias("newest")
        )
        return {
            HOURLY_WINDOWS: Patch(latest_df.select("*", "newest.*"), days, retired=days)
        }

    with use_small_state_conf(lines.sparkSession):
        return start_batch_commits(
            compute_subtotals(windowed_df, keys), folder, upsert, every, "update"
        )


def start_feed_health(
    lines: DataFrame, folder: str, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain `FEED_HEALTH`: line and reject counts in 1-hour windows sliding every 15 minutes."""
    n_lines = F.count("*")
    n_rejected = F.count_if(~is_valid())
    health_df = (
        parse_feed(lines)
        .groupBy(F.window("received_at", "60 minutes", "15 minutes"))
        .agg(
            n_lines.alias("n_lines"),
            n_rejected.alias("n_rejected"),
            (n_rejected / n_lines).alias("reject_rate"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return start_batch_overwrites(health_df, folder, FEED_HEALTH, every)
