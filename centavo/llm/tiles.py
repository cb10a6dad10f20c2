"""Pairwise comparison within groups, partitioned into tiles of bounded size.

Each group is hash-partitioned into blocks, and a tile pairs a block with itself or another block.
Every pair of members belongs to exactly one tile. Pairs exist only as temporary arrays inside a
task and are never materialized as rows.

Members flagged as `core` do not need to be compared with each other. They are assigned to separate
blocks, which are paired only with the non-core ("open") blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import lookup, get_shuffle_partitions
from centavo.llm import arrays

_TILE = ("group", "low_block", "high_block")
_PAIRS_AT_ONCE = 2**16


def with_block_counts(members: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Add per-group block counts to the materialized `members` (`group`, `key`, `core`)."""

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / capacity),
            F.count_if(condition),
        )

    block_counts_df = (
        members.groupBy("group")
        .agg(
            count_blocks(~F.col("core")).alias("n_open"),
            count_blocks(F.col("core")).alias("n_core"),
        )
        .filter((F.col("n_open") > 1) | (F.col("n_core") > 0))
    )
    return lookup(members, block_counts_df, ["group"], "left").fillna(
        {"n_open": 1, "n_core": 0}
    )


def deal(members: DataFrame, *payload: str) -> DataFrame:
    """Replicate each row from `with_block_counts` to its block's tiles, sorted for `read`."""
    is_core, n_open, n_core, other_block = map(
        F.col, ("core", "n_open", "n_core", "other_block")
    )
    key_hash = F.xxhash64("key")
    block = F.when(is_core, n_open + F.pmod(key_hash, n_core)).otherwise(
        F.pmod(key_hash, n_open)
    )
    max_other_block = F.when(is_core, n_open).otherwise(n_open + n_core) - 1
    other_blocks = F.when(n_open > 0, F.sequence(F.lit(0), max_other_block))
    return (
        members.withColumn("other_block", F.explode(other_blocks))
        .select(
            "group",
            F.least(block, other_block).alias("low_block"),
            F.greatest(block, other_block).alias("high_block"),
            F.signum(block - other_block).cast("byte").alias("side"),
            "key",
            *payload,
        )
        .repartition(get_shuffle_partitions(members.sparkSession), *_TILE)
        .sortWithinPartitions(*_TILE, "side", "key")
    )


@dataclass(frozen=True)
class TileBatch:
    """A record batch of one or more complete tiles, with their row offsets."""

    rows: pa.RecordBatch
    bounds: np.ndarray

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all candidate pairs in chunks of bounded size."""
        side = self.rows["side"].to_numpy()
        tile_ids = arrays.segment_ids(self.bounds)
        row = np.arange(len(side))
        ends = self.bounds[1:][tile_ids]
        n_high = arrays.counts(side > 0, self.bounds)[tile_ids]
        n_pairs = np.select([side == 0, side < 0], [ends - row - 1, n_high])
        for chunk in np.split(
            row, arrays.find_group_starts(n_pairs.cumsum() // _PAIRS_AT_ONCE)[1:]
        ):
            counts = n_pairs[chunk]
            yield chunk.repeat(counts), arrays.concat_ranges(
                ends[chunk] - counts, counts
            )


def read(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    """Rebatch a partition produced by `deal` so that no tile is split across batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = arrays.find_group_starts(*(rows[name].to_numpy() for name in _TILE))
        if offsets[-1]:
            yield TileBatch(rows[: offsets[-1]], offsets)
        pending = rows[offsets[-1] :]
    if pending is not None:
        yield TileBatch(pending, np.array([0, len(pending)]))


class UnionFind:
    """Disjoint-set structure that tracks the connected components of rows."""

    def __init__(self, keys: np.ndarray):
        self._keys, self._nodes = np.unique(keys, return_inverse=True)
        self._roots = np.arange(len(self._keys))

    def apart(
        self, one: np.ndarray, other: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose rows are in different components."""
        roots = self._roots[self._nodes]
        is_disconnected = roots[one] != roots[other]
        return one[is_disconnected], other[is_disconnected]

    def link(self, one: np.ndarray, other: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        while len(one):
            pair_roots = self._roots[self._nodes[one]], self._roots[self._nodes[other]]
            np.minimum.at(self._roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            one, other = self.apart(one, other)

    def spanning_links(self) -> dict[str, np.ndarray]:
        """Return an edge from each distinct key (`one`) to its component's minimum key (`other`)."""
        return {"one": self._keys, "other": self._keys[self._roots]}

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the row values by key, in the same order as `spanning_links`."""
        return np.bincount(self._nodes, values).astype(np.int64)
