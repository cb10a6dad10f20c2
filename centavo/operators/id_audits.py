"""Audits of transaction ids: duplicates, sequence gaps and mismatches between sources."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.aggregates import weighted_total
from centavo.schemas import HISTORY

# Ids of up to 18 digits fit in 60 bits: a 64-id bitmap word, then three levels of 2^18 blocks each.
_WORD_BITS = 6
_LEVEL_BITS = 18
_LEVELS = 3


def duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Return duplicated non-empty ids with version counts and the amount added by exact repeats."""
    copies = F.col("copies")
    return (
        transactions.filter(F.col("id") != "")
        .groupBy(*HISTORY.names)
        .agg(F.count("*").alias("copies"))
        .groupBy("id")
        .agg(
            F.sum(copies).alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
            F.min("data").alias("first_data"),
            F.max("data").alias("last_data"),
            weighted_total(copies - 1).alias("repeated_valor"),
        )
        .filter(F.col("n_rows") > 1)
    )


def reconcile(file_records: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Compare amounts and dates between files and feed per non-empty id, ignoring duplicates."""
    compare_columns = ["id", "valor", "data"]
    n_csv, n_feed = F.col("n_csv"), F.col("n_feed")
    combined = file_records.select(
        *compare_columns, F.lit(True).alias("in_file")
    ).union(feed_records.select(*compare_columns, F.lit(False)))
    status = (
        F.when(n_feed == 0, "csv_only")
        .when(n_csv == 0, "feed_only")
        .when(F.col("agree"), "match")
        .otherwise("differ")
    )
    return (
        combined.groupBy(*compare_columns)
        .agg(
            F.count_if("in_file").alias("n_csv"),
            F.count_if(~F.col("in_file")).alias("n_feed"),
        )
        .groupBy("id")
        .agg(
            F.bool_and((n_csv > 0) & (n_feed > 0)).alias("agree"),
            F.sum(n_csv).alias("n_csv"),
            F.sum(n_feed).alias("n_feed"),
        )
        .filter(F.col("id") != "")
        .select("id", n_csv, n_feed, status.alias("status"))
    )


def id_gaps(df: DataFrame) -> DataFrame:
    """Find the missing ranges in the sequence of numeric ids with 1 to 18 digits.

    Avoids a global sort: gaps within a 64-id word are read from its bitmap, and gaps between
    words are found hierarchically in progressively larger blocks.
    """
    numeric_ids = df.filter(F.col("id").rlike(r"\A[0-9]{1,18}\z"))
    words = _words(numeric_ids.select(F.col("id").cast("long").alias("number")))
    pairs_within_word = F.arrays_zip("present", F.slice("present", 2, 63))
    adjacent_pairs = words.select(F.inline(pairs_within_word)).toDF("low", "high")
    for boundary_pairs in _iter_block_boundaries(words):
        adjacent_pairs = adjacent_pairs.union(boundary_pairs)

    low, high = F.col("low"), F.col("high")
    return adjacent_pairs.filter(high - low > 1).select(
        (low + 1).alias("first_missing"),
        (high - 1).alias("last_missing"),
        (high - low - 1).alias("n_missing"),
    )


def _words(numbers: DataFrame) -> DataFrame:
    """Return the sorted numbers `present` in each `block` of 64, shuffling only bitmaps."""
    number = F.col("number")
    bitmap = F.col("bits")
    block = F.col("block")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (number % 64).cast("int")
    )
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda offset: F.getbit(bitmap, offset) == 1
    )
    return (
        numbers.groupBy(F.shiftright(number, _WORD_BITS).alias("block"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .select(
            block,
            F.transform(offsets, lambda offset: block * 64 + offset).alias("present"),
        )
    )


def _iter_block_boundaries(words: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame per level pairing the previous block's last id with each block's first."""
    range_columns = ("block", "first", "last")
    blocks = words.select("block", F.array_min("present"), F.array_max("present")).toDF(
        *range_columns
    )
    previous_last = F.lag("last").over(Window.partitionBy("block").orderBy("first"))
    for _ in range(_LEVELS):
        keyed_by_parent = blocks.withColumn("block", F.shiftright("block", _LEVEL_BITS))
        yield keyed_by_parent.select(previous_last, "first")
        blocks = (
            keyed_by_parent.groupBy("block")
            .agg(F.min("first"), F.max("last"))
            .toDF(*range_columns)
        )
