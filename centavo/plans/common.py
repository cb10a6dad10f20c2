"""Input readers and output type conversions shared by the named queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from centavo.distributed.lookup import Lookup
from centavo.operators import parsing
from centavo.sources import tables
from centavo.sources.deliveries import parse_archived_deliveries, write_deliveries
from centavo.sources.feed import stream_received_lines
from centavo.sources.replay import Replay
from centavo.sources.scratch import create_scratch_folder
from centavo.sources.store import Snapshot, open_snapshot


def read_history_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid transactions from the history table."""
    return parsing.get_valid_history_transactions(tables.history(spark, data_dir))


def read_feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid transactions from the recorded feed."""
    return parsing.get_valid_feed_transactions(tables.feed_lines(spark, data_dir))


def read_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV records directly from the archive."""
    return parse_archived_deliveries(tables.csv_lines(spark, data_dir))


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the files in `csv_files`, including headers, with `landed_at`."""
    landing_times = tables.csv_files(spark, data_dir).select("file_id", "landed_at")
    return Lookup.of(landing_times, ["file_id"]).join(tables.csv_lines(spark, data_dir))


def csv_folder(records: DataFrame, key: str | None = None) -> str:
    """Write archived records as CSV files to a scratch folder and return its path."""
    folder = f"{create_scratch_folder(records.sparkSession, 'deliveries')}/csv"
    write_deliveries(records, folder, key)
    return folder


def replay_feed(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], **job_kwargs
) -> Snapshot:
    """Replay the recorded feed through a streaming job in arrival order and return its snapshot."""
    lines = tables.feed_lines(spark, data_dir)
    replay = Replay(lines, "received_at")
    stream = stream_received_lines(spark, replay.parquet(lines, "received_at"))
    folder = create_scratch_folder(spark, "job")
    replay.run(lambda: job(stream, folder=folder, every=None, **job_kwargs))
    return open_snapshot(spark, folder)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
