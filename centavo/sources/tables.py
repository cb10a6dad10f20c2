"""Readers for the four input tables, each a Parquet file or folder inside the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from centavo import schemas


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read past transactions, typed but not validated: all columns are nullable and none is a key."""
    return _read_table(spark, data_dir, "transacoes", schemas.HISTORY)


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing of delivered CSV files with their landing timestamps."""
    return _read_table(spark, data_dir, "csv_files", schemas.CSV_FILES)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived text of the delivered files, one row per line; line 1 is the header."""
    return _read_table(spark, data_dir, "csv_lines", schemas.CSV_LINES)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded line feed. Arrival order is given by `received_at`, then `msg_id`."""
    return _read_table(spark, data_dir, "feed_lines", schemas.FEED_LINES)
