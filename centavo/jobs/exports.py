"""Export records as feed lines for the processor and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.functions.records import escape_line, unescape_line
from centavo.jobs.relay import relay_deliveries
from centavo.operators import parsing
from centavo.schemas import LONG, TIMESTAMP_NTZ, STRING, struct
from centavo.sources.deliveries import read_deliveries
from centavo.sources.store import Snapshot, Store, Table

QUARANTINE = Table(
    "quarantine",
    struct(msg_id=LONG, received_at=TIMESTAMP_NTZ, value=STRING, reason=STRING),
)


def convert_deliveries(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Convert unprocessed CSV files to text files of feed lines for the processor.

    Wraps `relay_deliveries`, storing its ledger in a hidden subdirectory of `output_dir`.
    """
    relay_deliveries(spark, input_dir, output_dir, f"{output_dir}/_relay")


def convert_keyed(
    spark: SparkSession, input_dir: str, output_dir: str, key: str
) -> DataFrame:
    """Convert records with a `key` column to feed lines and return each line with its key.

    Writes two partitions under the new directory `output_dir` in a single pass: `copy=feed` holds
    the feed lines and `copy=keyed` prefixes each with its key. See `read_deliveries` for `key`.
    """
    line_by_copy = F.create_map(
        F.lit("feed"), "value", F.lit("keyed"), F.concat_ws(",", key, "value")
    )
    lines = _to_feed_lines(_with_read_order(read_deliveries(spark, input_dir, key)))
    exploded_lines = lines.select(
        "offset", "read_order", F.explode(line_by_copy).alias("copy", "line")
    )
    sorted_lines = exploded_lines.sortWithinPartitions(
        "copy", "offset", "read_order"
    ).drop("read_order")
    sorted_lines.write.partitionBy("copy", "offset").text(output_dir)

    written_lines = spark.read.schema(
        struct(value=STRING, copy=STRING, offset=STRING)
    ).text(output_dir)
    if not written_lines.inputFiles():
        return lines.select(key, "value")
    parts = F.split("value", ",", 2)
    keyed_lines = written_lines.filter(F.col("copy") == "keyed")
    return keyed_lines.select(
        parts[0].cast(LONG).alias(key), unescape_line(parts[1]).alias("value")
    )


def _with_read_order(records: DataFrame) -> DataFrame:
    """Add each record's input split `offset` and its `read_order`.

    Output is partitioned by split offset, so reading it in path order preserves the record order
    of each source file without a shuffle.
    """
    offset = F.lpad(F.col("block_start").cast(STRING), 16, "0")
    return records.withColumns(
        {"offset": offset, "read_order": F.monotonically_increasing_id()}
    )


def _to_feed_lines(records: DataFrame) -> DataFrame:
    return parsing.encode_csv_as_feed(records).withColumn(
        "value", escape_line(F.col("value"))
    )


def export_history(history: DataFrame, output_dir: str) -> DataFrame:
    """Write typed rows as feed lines to text files in a new directory and return the lines."""
    lines = parsing.encode_history_as_feed(history)
    lines.write.text(output_dir)
    return lines


def quarantine(feed_lines: DataFrame, store_dir: str) -> Snapshot:
    """Overwrite the `QUARANTINE` table with the invalid lines and their rejection reasons."""
    store = Store(feed_lines.sparkSession, store_dir)
    return store.commit({QUARANTINE: parsing.get_rejected_lines(feed_lines)})
