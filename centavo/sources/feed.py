"""Streaming sources for the line feed, where each `value` is one `;`-separated record."""

from pyspark.sql import DataFrame, SparkSession

from centavo import schemas
from centavo.functions.records import unescape_line
from centavo.sources.folders import create_file_stream_reader

DEFAULT_HOST = "localhost"
DEFAULT_PORT = 9999


def stream_socket_lines(
    spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT
) -> DataFrame:
    """Stream lines from a TCP socket. The source is not replayable, so the stream cannot resume."""
    return spark.readStream.format("socket").options(host=host, port=port).load()


def stream_text_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from UTF-8 text files as they land under `folder`."""
    lines = create_file_stream_reader(
        spark, schemas.struct(value=schemas.STRING), files_per_batch
    ).text(folder)
    return lines.select(unescape_line(lines["value"]).alias("value"))


def stream_received_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines with message ID, connection ID and arrival time from Parquet under `folder`."""
    return create_file_stream_reader(
        spark, schemas.FEED_LINES, files_per_batch
    ).parquet(folder)


def stream_landed_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines of delivered files with their landing time from Parquet under `folder`."""
    return create_file_stream_reader(
        spark, schemas.LANDED_LINES, files_per_batch
    ).parquet(folder)
