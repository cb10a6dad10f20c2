"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Texts with the same words are deduplicated to one representative.
2. Representatives that share a MinHash band become candidate pairs. Their signatures are compared
   incrementally, and a pair is pruned as soon as it is unlikely to reach the threshold.
3. The remaining pairs group texts into connected components. Only those texts are read again, and
   each remaining pair within a component is verified against its full shingle sets.

Oversized buckets and components are split into tiles, which emit counts and spanning edges instead
of all pairs. The dense core of such a group is found with one comparison per text and needs no
further internal comparisons, so large near-duplicate clusters have roughly linear cost. Only
non-core texts are compared with the whole group, and those that are in it only because of shared
boilerplate are skipped: see `centavo.llm.loners`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.distributed.components import connected_components
from centavo.distributed.lookup import Lookup, lookup
from centavo.distributed.materialize import materialize
from centavo.llm import arrays, cores, frames, tasks, tiles
from centavo.llm.loners import find_isolated_docs
from centavo.llm.minhash import SIGNATURE_DTYPE, SimilarityConfig
from centavo.llm.sieve import join_with_bloom_filter

SIGNATURES_PER_BLOCK = 1024
TEXTS_PER_BLOCK = 250
SHINGLES_PER_BLOCK = 250_000

_SKETCH = "digest binary, n_shingles long, signature binary"


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size`, `n_links` and `kept` for each document.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates.
    A class is a connected component of the similarity graph. The row with the smallest `doc_id`
    (null IDs sort lowest) is kept and provides the `class_id`. Texts shorter than one shingle only
    match texts with the same words; null and blank texts are treated as equal. Repeated rows are
    duplicates, of which at most one is kept. Other columns are ignored.
    """
    return _cluster_near_duplicates(
        frames.keyed(docs), similarity, count_links=True
    ).drop("key")


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that `similarity_classes` keeps for each class, with all columns unchanged."""
    rows = frames.keyed(docs)
    return frames.filter_kept_rows(
        rows, _cluster_near_duplicates(rows, similarity, count_links=False), docs
    )


def _cluster_near_duplicates(
    rows: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Cluster near duplicates. Without `count_links`, `n_links` may omit redundant edges."""
    rows_with_sketches = tasks.with_arrow_column(
        rows, "sketch", _SKETCH, partial(_compute_sketches, similarity), "text"
    )
    sketches = materialize(rows_with_sketches.select("key", "doc_id", "sketch.*"))
    distinct_sketches = materialize(
        sketches.groupBy("digest", "n_shingles", "signature").agg(
            F.min("key").alias("key"),
            F.min_by("doc_id", "key").alias("doc_id"),
            F.count("*").alias("copies"),
        )
    )
    texts = rows.select("key", "text")
    candidate_edges = _find_candidate_edges(distinct_sketches, texts, similarity)
    components = connected_components(candidate_edges).toDF("key", "group")
    candidates = frames.attach(
        distinct_sketches.drop("digest", "doc_id"),
        frames.materialize_and_clean_shuffle(components),
    )
    members = frames.materialize_and_clean_shuffle(
        join_with_bloom_filter(texts, materialize(candidates))
    )
    verified_edges = frames.materialize_and_clean_shuffle(
        _verify_edges(members, similarity, count_links)
    )

    is_unique = F.col("class_key").isNull()
    return lookup(
        sketches,
        _assign_duplicate_clusters(distinct_sketches, verified_edges),
        ["digest"],
        "left",
    ).select(
        "key",
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("class_id"))
        .alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (is_unique | (F.col("key") == F.col("class_key"))).alias("kept"),
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = similarity.shingles(texts)
    signatures = similarity.signatures(shingles, offsets)
    signature_offsets = (
        np.arange(len(offsets)) * similarity.n_values * SIGNATURE_DTYPE.itemsize
    )
    columns = {
        "digest": [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ],
        "n_shingles": np.diff(offsets),
        "signature": arrays.to_arrow_slices(
            signatures.ravel(), signature_offsets, pa.binary()
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_candidate_edges(
    distinct_sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges with the same connectivity as the candidate pairs that pass pruning."""
    band_bytes = similarity.band_values * SIGNATURE_DTYPE.itemsize
    band = F.col("band")
    bucket_id = F.xxhash64(
        band, F.substring("signature", band * band_bytes + 1, band_bytes)
    )
    bands = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    bucket_entries = distinct_sketches.withColumn("band", bands).select(
        bucket_id.alias("group"), "key"
    )
    buckets = bucket_entries.groupBy("group").agg(
        F.count("*").alias("size"), F.min("key").alias("leader")
    )
    leader = F.when(F.col("size") > SIGNATURES_PER_BLOCK, F.col("leader")).alias(
        "leader"
    )
    candidate_buckets = frames.materialize_and_clean_shuffle(
        buckets.filter(F.col("size") > 1).select("group", leader)
    )
    candidates = frames.materialize_and_clean_shuffle(
        Lookup.of(candidate_buckets, ["group"]).join(bucket_entries)
    )

    signatures = distinct_sketches.select("key", "signature")
    leader_edges = _link_to_representatives(
        candidates.dropna(subset="leader"), signatures, similarity
    )
    flagged_candidates = _with_core_flag(candidates, leader_edges, ["key", "leader"])
    if leader_edges is not None:
        flagged_candidates = _drop_isolated_docs(flagged_candidates, texts, similarity)
    candidate_signatures = frames.attach(
        tiles.with_block_counts(flagged_candidates, F.lit(1), SIGNATURES_PER_BLOCK),
        signatures,
    )
    prune = partial(_prune_tiles, similarity)
    edges = tasks.map_partitions(
        tiles.deal(candidate_signatures, "signature"), prune, "one long, other long"
    )
    edges = edges if leader_edges is None else edges.union(leader_edges)
    return edges.filter(F.col("one") != F.col("other")).distinct()


def _link_to_representatives(
    bucket_members: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Return the cores of oversized buckets as the (`key`, `leader`) pairs that pass pruning."""

    def passes_pruning(
        member_signatures: pa.Array, leader_signatures: pa.Array
    ) -> pa.Array:
        indices = np.arange(len(member_signatures))
        signature_matrix = _signatures(
            pa.concat_arrays([member_signatures, leader_signatures])
        )
        return pa.array(
            np.isin(
                indices,
                similarity.prune(
                    signature_matrix, indices, indices + len(member_signatures)
                )[0],
            )
        )

    if bucket_members.isEmpty():
        return None
    pairs = materialize(
        frames.attach(bucket_members.select("key", "leader").distinct(), signatures)
    )
    leaders = pairs.filter(F.col("key") == F.col("leader")).select(
        "leader", "signature"
    )
    signature_pairs = Lookup.of(leaders.toDF("leader", "leading"), ["leader"]).join(
        pairs
    )
    flagged_pairs = tasks.with_arrow_column(
        signature_pairs, "survives", "boolean", passes_pruning, "signature", "leading"
    )
    return materialize(flagged_pairs.filter("survives").select("key", "leader"))


def _drop_isolated_docs(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop documents with no possible match from buckets whose non-core rows exceed one block."""
    non_core_counts = (
        members.filter(F.isnotnull("leader") & ~F.col("core")).groupBy("group").count()
    )
    oversized_buckets = materialize(
        non_core_counts.filter(F.col("count") > SIGNATURES_PER_BLOCK).select("group")
    )
    if oversized_buckets.isEmpty():
        return members
    bucket_lookup = Lookup.of(oversized_buckets, ["group"])
    bucket_members = materialize(bucket_lookup.join(members, "semi"))
    member_texts = join_with_bloom_filter(
        texts, materialize(bucket_members.select("key").distinct()), "semi"
    )
    retained_members = frames.attach(
        bucket_members,
        frames.materialize_and_clean_shuffle(
            find_isolated_docs(member_texts, similarity)
        ),
        "anti",
    )
    return frames.materialize_and_clean_shuffle(
        bucket_lookup.join(members, "anti").unionByName(retained_members)
    )


def _with_core_flag(
    members: DataFrame, core: DataFrame | None, join_keys: list[str]
) -> DataFrame:
    if core is None:
        return members.withColumn("core", F.lit(False))
    flagged_members = frames.attach(
        members, core.select(*join_keys, F.lit(True).alias("core")), "left", join_keys
    )
    return frames.materialize_and_clean_shuffle(flagged_members.fillna({"core": False}))


def _prune_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for tile_batch in tiles.read(batches):
        signatures = _signatures(tile_batch.rows["signature"])
        union_find = tiles.UnionFind(tile_batch.rows["key"].to_numpy())
        for pairs in tile_batch.pairs():
            union_find.link(*similarity.prune(signatures, *union_find.apart(*pairs)))
        yield union_find.spanning_links()


def _verify_edges(
    members: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return spanning edges of the similar pairs. `links` is a partial match count for `one`."""
    cost = F.greatest("n_shingles", F.lit(SHINGLES_PER_BLOCK // TEXTS_PER_BLOCK))
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"), F.sum(cost).alias("load")
    )
    oversized_groups = materialize(
        group_stats.filter(F.col("load") > SHINGLES_PER_BLOCK).drop("load")
    )
    find_core = cores.clique if count_links else cores.star
    core = (
        None
        if oversized_groups.isEmpty()
        else materialize(find_core(members, oversized_groups, similarity))
    )

    members_with_block_counts = tiles.with_block_counts(
        _with_core_flag(members, core, ["key"]), cost, SHINGLES_PER_BLOCK
    )
    tiled_members = tiles.deal(members_with_block_counts, "signature", "copies", "text")
    verify = partial(_verify_tiles, similarity)
    edges = tasks.map_partitions(
        tiled_members, verify, "one long, other long, links long"
    )
    return edges if core is None else edges.union(core)


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for tile_batch in tiles.read(batches):
        signatures = _signatures(tile_batch.rows["signature"])
        union_find = tiles.UnionFind(tile_batch.rows["key"].to_numpy())
        shingle_sets = _ShingleSets(
            similarity.shingle_sets(tile_batch.rows["text"]), tile_batch.bounds
        )
        copy_counts = tile_batch.rows["copies"].to_numpy()
        match_counts = np.zeros(len(tile_batch.rows), np.int64)
        for pairs in tile_batch.pairs():
            left, right = similarity.prune(signatures, *pairs)
            is_similar = shingle_sets.jaccard(left, right) >= similarity.threshold
            left, right = left[is_similar], right[is_similar]
            np.add.at(match_counts, left, copy_counts[right])
            np.add.at(match_counts, right, copy_counts[left])
            union_find.link(left, right)
        yield {**union_find.spanning_links(), "links": union_find.totals(match_counts)}


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), SIGNATURE_DTYPE).reshape(
        len(column), -1
    )


class _ShingleSets:
    """Shingle sets encoded as bitmaps over the shingles shared by at least two texts in a tile."""

    def __init__(self, shingle_sets: list[np.ndarray], tile_bounds: np.ndarray):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._tile = arrays.segment_ids(tile_bounds)
        self._tile_bounds = tile_bounds
        self._bitmaps = [
            self._bitmap(shingle_sets[start:end])
            for start, end in zip(tile_bounds, tile_bounds[1:])
        ]

    def jaccard(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Compute the Jaccard similarity of each row pair. Pairs must be sorted by `one`."""
        intersection_sizes = np.zeros(len(one), np.int64)
        group_bounds = np.append(arrays.find_group_starts(one), len(one))
        for start, end in zip(group_bounds, group_bounds[1:]):
            tile = self._tile[one[start]]
            bitmap = self._bitmaps[tile]
            tile_start = self._tile_bounds[tile]
            intersection = (
                bitmap[other[start:end] - tile_start] & bitmap[one[start] - tile_start]
            )
            intersection_sizes[start:end] = np.bitwise_count(intersection).sum(axis=1)
        return intersection_sizes / (
            self._sizes[one] + self._sizes[other] - intersection_sizes
        )

    @staticmethod
    def _bitmap(shingle_sets: list[np.ndarray]) -> np.ndarray:
        _, shingle_ids, doc_frequencies = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_frequencies > 1
        shared_mask = is_shared[shingle_ids]
        row_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )[shared_mask]
        bit_indices = (is_shared.cumsum() - 1)[shingle_ids[shared_mask]]
        bitmap = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmap,
            (row_indices, bit_indices // 64),
            1 << (bit_indices % 64).astype(np.uint64),
        )
        return bitmap


def _assign_duplicate_clusters(
    distinct_sketches: DataFrame, verified_edges: DataFrame
) -> DataFrame:
    """Return the cluster and match count per `digest` for texts with exact or near duplicates."""
    components = connected_components(verified_edges).toDF("key", "component")
    match_stats = materialize(
        verified_edges.select(F.col("one").alias("key"), "links")
        .unionByName(components, allowMissingColumns=True)
        .groupBy("key")
        .agg(F.sum("links").alias("links"), F.max("component").alias("component"))
    )
    matched_docs = materialize(
        frames.attach(
            distinct_sketches.select("key", "doc_id", "digest", "copies"),
            match_stats,
            "left",
        )
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        .withColumn("component", F.coalesce("component", "key"))
        .filter(F.col("n_links") > 0)
    )
    clusters = matched_docs.groupBy("component").agg(
        F.min("key").alias("class_key"),
        F.min_by("doc_id", "key").alias("class_id"),
        F.sum("copies").alias("class_size"),
    )
    return lookup(
        matched_docs.select("digest", "n_links", "component"), clusters, ["component"]
    )
