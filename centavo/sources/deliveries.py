"""Read delivered CSV files from a folder or the archive, and write them back out.

Every reader skips each file's first line, regardless of its content, and returns the six
positional string columns of `schemas.RECORD`, plus `delivery` (the source file) and `linha`
(the raw record).

The files are read as text because Spark's CSV source treats the first non-blank line as the
header and misparses malformed quoting; see `records.split_csv_line`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo import schemas
from centavo.functions.records import is_blank, escape_line, unescape_line
from centavo.operators.parsing import split_csv_lines
from centavo.sources.folders import create_file_stream_reader

FILES_PER_BATCH = 10
# Files up to this size are read whole. Larger files are split across tasks.
WHOLE_FILE_BYTES = 8 * 1024**2

# Escaped lines never contain these separator and quote characters, so they are written verbatim.
_WRITE = {
    "header": True,
    "sep": "\n",
    "quote": "\r",
    "escape": "\r",
    "comment": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TEXT = schemas.struct(value=schemas.STRING)


def read_deliveries(
    spark: SparkSession, folder: str, key: str | None = None
) -> DataFrame:
    """Read records from all files under `folder`. `block_start` is the offset of the file split.

    Blank lines are dropped. `key` names an integer column that prefixes each record, as
    optionally written by `write_deliveries`.
    """
    return _read_records(
        lambda wholetext: spark.read.text(folder, wholetext, recursiveFileLookup=True),
        key,
    )


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the same records as `read_deliveries`, picking up files as they land.

    Spark tracks processed files by path, so a file with a reused name must land in its own folder.
    """
    return _read_records(
        lambda wholetext: create_file_stream_reader(spark, _TEXT, files_per_batch).text(
            folder, wholetext
        ),
        None,
    )


def parse_archived_deliveries(csv_lines: DataFrame) -> DataFrame:
    """Parse archived lines except the header, keeping blank ones; `delivery` is the file ID."""
    body = csv_lines.filter(F.col("line_no") != 1)
    return split_csv_lines(body.withColumn("delivery", F.col("file_id").cast("string")))


def write_deliveries(
    records: DataFrame,
    folder: str,
    key: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write raw records to a new folder as CSV files with a header.

    Each task writes one file, so small deliveries share a file and large ones span several.
    To trace records back to their source, pass a `key` column to prepend to each one.
    """
    keys = [key] if key else []
    line = escape_line(F.concat_ws(",", *keys, "linha"))
    header = ",".join([*keys, *schemas.HISTORY.names])
    lines = records.filter(~is_blank(F.col("linha"))).select(
        line.alias(header), *partition_by
    )
    lines.write.options(**_WRITE).partitionBy(*partition_by).csv(folder)


def _read_records(read_text: Callable[[bool], DataFrame], key: str | None) -> DataFrame:
    """Parse records from `read_text`, which returns a row per file if passed True, else per line."""
    path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    is_small = F.col("_metadata.file_size") <= WHOLE_FILE_BYTES
    small_file_lines = (
        read_text(True)
        .filter(is_small)
        .select(path, block_start, F.explode(_lines_after_header("value")))
    )
    large_file_lines = (
        read_text(False).filter(~is_small).select(path, block_start, "value")
    )
    lines = (
        small_file_lines.union(
            large_file_lines.filter(~_is_first_line("file_path", "file_block_start"))
        )
        .toDF("delivery", "block_start", "linha")
        .filter(~is_blank(F.col("linha")))
        .withColumn("linha", unescape_line(F.col("linha")))
    )
    if key:
        parts = F.split("linha", ",", 2)
        lines = lines.withColumns({key: parts[0].cast("long"), "linha": parts[1]})
    return split_csv_lines(lines)


def _lines_after_header(content: str) -> Column:
    """Split file content on the same line endings as Spark's line reader, dropping the header."""
    normalized = F.replace(
        F.replace(content, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.split(F.get(F.split(normalized, "\n", 2), 1), "\n")


def _is_first_line(path: str, block_start: str) -> Column:
    """Flag the first line of each file's first block. Rows must still be in scan order.

    No built-in function can access the previous row without a shuffle, so this uses a vectorised
    UDF. The UDF receives only an eight-byte hash per line, not the text.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = np.zeros(1, np.int64)
        for batch in batches:
            hashes = np.concatenate([hashes[-1:], batch.to_numpy()])
            yield pa.array(hashes[1:] != hashes[:-1])

    is_new_block = differs_from_previous.asNondeterministic()(
        F.xxhash64(path, block_start)
    )
    return is_new_block & (F.col(block_start) == 0)
