"""Append valid feed transactions to a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from centavo.operators.parsing import get_valid_feed_transactions
from centavo.schemas import LONG, TIMESTAMP_NTZ, TRANSACTION_COLUMNS, struct
from centavo.sources.store import Table, open_snapshot
from centavo.streaming.runner import (
    DEFAULT_INTERVAL,
    Batch,
    Changes,
    start_batch_commits,
)

INGESTED = Table(
    "transactions",
    struct(msg_id=LONG, received_at=TIMESTAMP_NTZ, **TRANSACTION_COLUMNS),
    appended=True,
    section="mes_ano",
    partition_by=("mes_ano",),
)


def start_ingest(
    lines: DataFrame, folder: str, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append each valid line exactly once to `INGESTED`, a Parquet table partitioned by month.

    Other jobs may concurrently compact the table or append recovered lines to it.
    """

    def append_batch(batch: Batch) -> Changes:
        return {INGESTED: partition_by_month(batch.rows)}

    return start_batch_commits(
        get_valid_feed_transactions(lines), folder, append_batch, every, shared=True
    )


def partition_by_month(transactions_df: DataFrame) -> DataFrame:
    """Conform rows to the `INGESTED` schema and rebalance them by month.

    A small month is written as one file, while a large month is split across tasks.
    """
    return INGESTED.conform(transactions_df).hint("rebalance", "mes_ano")


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that `start_ingest` writes to `folder`."""
    return open_snapshot(spark, folder).read(INGESTED)
