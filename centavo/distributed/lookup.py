"""Skew-resistant joins against lookup tables of any size that have few rows per key."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from centavo.distributed.materialize import materialize

_SALT = "_salt"
_FIELD_BYTES = 16
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampNTZType)

# A key is skewed if its rows exceed one split of a task's input. Enough rows are sampled per
# split that sampling noise does not make a key look skewed.
_SPLITS_PER_TASK = 4
_SAMPLES_PER_SPLIT = 50


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt(ways: Column | int) -> Column:
    """Return a salt in `[0, ways)` from the partition ID, so even identical rows stay distributed.

    Unlike a random salt, it is deterministic across task retries.
    """
    return F.spark_partition_id() % ways


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each skewed key to the number of salt buckets it needs.

    Keys are counted in a sample. Both the sample and the result scale with the number of shuffle
    partitions.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_rows = df.count()
    if n_rows <= _SAMPLES_PER_SPLIT:
        return {}
    fraction = min(1.0, n_partitions * _SPLITS_PER_TASK * _SAMPLES_PER_SPLIT / n_rows)
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    skewed_keys = (
        sample.groupBy("key").count().filter(F.col("count") > _SAMPLES_PER_SPLIT)
    )
    return {
        key_hash: min(
            n_partitions, 2 ** math.ceil(math.log2(count / _SAMPLES_PER_SPLIT))
        )
        for key_hash, count in skewed_keys.collect()
    }


def spread(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for each row's key: 1 unless the key is skewed in `df`."""
    hashes_by_ways = defaultdict(list)
    for key_hash, ways in find_skewed_keys(df, keys).items():
        hashes_by_ways[ways].append(key_hash)
    key_hash = F.xxhash64(*keys)
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), ways)
            for ways, hashes in hashes_by_ways.items()
        ),
        F.lit(1)
    )


@dataclass(frozen=True)
class Lookup:
    """A stored or materialized lookup table whose size is estimated once and reused across joins.

    The table is broadcast only if its size is within `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise both sides are shuffled, and skewed keys are salted to distribute them across tasks.
    """

    table: DataFrame
    keys: list[str]
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup, scanning `table` to estimate its size. It should be cheap to re-read."""
        return cls(
            table,
            list(keys),
            table.agg(F.sum(_estimate_row_bytes(table.schema))).first()[0] or 0,
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table's estimated size is within the broadcast threshold."""
        return self.n_bytes <= _get_broadcast_threshold(self.table.sparkSession)

    def followed_by(self, table: DataFrame) -> "Lookup":
        """Create a lookup from a table with the same keys and new fixed-width values.

        If the current table can be broadcast, so can the new one, and the size estimate is reused.
        """
        stored = materialize(table)
        return (
            replace(self, table=stored)
            if self.fits_broadcast
            else Lookup.of(stored, self.keys)
        )

    def join(
        self, df: DataFrame, how: str = "inner", ways: Column | None = None
    ) -> DataFrame:
        """Join `df` to the table (`inner`, `left`, `semi` or `anti`). Null keys never match.

        Pass a precomputed `spread` of the join keys as `ways` to skip skew detection.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)

        n_partitions = get_shuffle_partitions(df.sparkSession)
        ways = spread(df, self.keys) if ways is None else ways
        salted = df.withColumn(_SALT, salt(ways))
        replicated = self.table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), ways - 1))
        )
        # Without a hint, Spark might still broadcast the table based on its compressed size.
        partition_fits = self.n_bytes / n_partitions <= _get_broadcast_threshold(
            df.sparkSession
        )
        hinted = replicated.hint("shuffle_hash" if partition_fits else "merge")
        return salted.join(hinted, [*self.keys, _SALT], how).drop(_SALT)


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize a computed table and join `df` to it; see `Lookup`."""
    return Lookup.of(materialize(table), keys).join(df, how)


def drop_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate `keys`, plus rare false positives from hash collisions.

    Only 8-byte hashes are counted, so duplicate detection shuffles full rows for candidates only.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).drop("count")
    )
    return lookup(hashed, duplicate_hashes, ["_hash"], "semi").drop("_hash")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def _estimate_row_bytes(schema: StructType) -> Column:
    variable_widths = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    )
    return sum(variable_widths, F.lit(_FIELD_BYTES * len(schema)).cast("long"))
