"""List the text files under a folder and read their lines with line numbers."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup, lookup, get_shuffle_partitions
from centavo.distributed.materialize import materialize
from centavo.distributed.settings import default_settings
from centavo.functions.records import unescape_line
from centavo.schemas import LONG, STRING
from centavo.sources.deliveries import WHOLE_FILE_BYTES

# Columns that identify one version of a file. `modified` is in epoch milliseconds.
FILE_COLUMNS = {"path": STRING, "size": LONG, "modified": LONG}

_MODIFIED = "_metadata.file_modification_time"

# Any other extension may indicate a compressed file, which only the line reader decompresses.
_PLAIN_NAME = r"(?i)(\.csv|\.txt|/[^./]*)$"
_GLOB_SIGNS = re.compile(r"[\\{}\[\]*?]")
# Match Spark's line reader, which splits on these line endings and skips a leading UTF-8 BOM.
_LINE_END = r"\r\n|\r|\n"
_BYTE_ORDER_MARK = r"\xEF\xBB\xBF"
# A single-byte encoding, so that splitting preserves even invalid UTF-8.
_BYTEWISE = "ISO-8859-1"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `FILE_COLUMNS` and `content` of every non-hidden, non-empty file.

    The folder is listed once, eagerly. A file is opened only if its `content` is used.
    """
    parallelism = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    # By default, Spark runs a task per subfolder, whose result overhead far exceeds the listing.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.sources.ignoreDataLocality": True,
    }
    with default_settings(spark, listing_conf):
        files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files.select(*_file_metadata_columns(), "content").coalesce(parallelism)


def read_listed_lines(listing: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Like `read_numbered_lines`, but for `selected_files`, a materialized subset of `listing`.

    The folder is not listed again, and files older than every selected file are never opened.
    Small uncompressed files are read whole; the rest are passed by path to the line reader.
    """
    can_read_whole = (F.col("size") <= WHOLE_FILE_BYTES) & F.col("path").rlike(
        _PLAIN_NAME
    )
    min_modified = F.lit(selected_files.agg(F.min("modified")).first()[0]).cast(LONG)
    file_lookup = Lookup.of(selected_files, list(FILE_COLUMNS))
    recent_files = listing.filter(can_read_whole & (F.col("modified") >= min_modified))
    text = F.decode("content", _BYTEWISE)
    stripped_text = F.regexp_replace(text, rf"\A{_BYTE_ORDER_MARK}|({_LINE_END})\z", "")
    lines = (
        file_lookup.join(recent_files, "semi", ways=F.lit(1))
        .select(*FILE_COLUMNS, F.posexplode(F.split(stripped_text, _LINE_END)))
        .select(
            *FILE_COLUMNS,
            (F.col("pos") + 1).cast(LONG).alias("line_no"),
            unescape_line(F.encode("col", _BYTEWISE).cast(STRING)).alias("linha"),
        )
    )
    remaining_files = selected_files.filter(~can_read_whole).select("path").collect()
    if paths := [
        _GLOB_SIGNS.sub(r"\\\g<0>", unquote(file.path)) for file in remaining_files
    ]:
        lines = lines.unionByName(
            file_lookup.join(
                read_numbered_lines(selected_files.sparkSession, paths), "semi"
            )
        )
    return materialize(lines)


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each line as `linha`, with a 1-based `line_no` and its file's `FILE_COLUMNS`.

    `paths` may be files or folders. Large files are split into blocks across tasks, and line
    numbers are derived from the cumulative line counts of the blocks.
    """
    text = spark.read.text(paths, recursiveFileLookup=True)
    lines = text.select(
        *_file_metadata_columns(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        unescape_line(F.col("value")).alias("linha"),
    )
    lines = materialize(lines)

    block_stats = lines.groupBy("path", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    offsets = block_stats.select(
        "path", "block", (cumulative_lines - F.col("last")).alias("shift")
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lookup(lines, offsets, ["path", "block"]).select(
        *FILE_COLUMNS, line_no, "linha"
    )


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.unix_millis(_MODIFIED).alias("modified"),
    ]
