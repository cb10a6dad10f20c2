"""Exact deduplication using counting quotient filters and byte-level verification.

Each partition counts its fingerprints in one filter per shard, and the filters are then merged by
shard. Only texts whose fingerprint occurs more than once are compared.
"""

import hashlib
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup, lookup, get_shuffle_partitions
from centavo.distributed.materialize import materialize
from centavo.llm import arrays, frames, tasks
from centavo.llm.quotient_filter import QuotientFilter
from centavo.llm.sieve import join_with_bloom_filter

_FINGERPRINTS_PER_FILTER = 2**21
_FILTER_SCHEMA = (
    "shard long, quotient_bits int, occupieds binary, run_ends binary, remainders binary,"
    " counters binary"
)


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are duplicates if they match after ASCII lowercasing; null is treated as an empty string.
    Each duplicate group keeps exactly one row, the one with the largest `doc_id` (null IDs sort
    lowest). Repeated rows are counted individually. Other columns are ignored.

    Lowering `fingerprint_bits` produces more candidates to compare but never changes the result.
    """
    return _flag_duplicates(frames.keyed(docs), fingerprint_bits).drop("key")


def drop_copies(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    keyed_docs = frames.keyed(docs)
    return frames.filter_kept_rows(
        keyed_docs, _flag_duplicates(keyed_docs, fingerprint_bits), docs
    )


def _flag_duplicates(keyed_docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("a fingerprint has 1 to 64 bits")
    texts = keyed_docs.select("key", "doc_id", frames.text_or_empty().alias("text"))
    compute_digests = partial(_compute_digests, fingerprint_bits)
    hashed_texts = tasks.with_arrow_column(
        texts, "of", "sha256 binary, fingerprint long", compute_digests, "text"
    )
    digests = materialize(hashed_texts.select("key", "doc_id", "of.*"))

    candidates = lookup(
        digests, _find_duplicate_fingerprints(digests), ["fingerprint"], "semi"
    )
    duplicate_groups = _group_identical_texts(
        join_with_bloom_filter(texts, materialize(candidates.select("key")), "semi")
    )
    is_unique = F.col("keep_key").isNull()
    return (
        Lookup.of(frames.materialize_and_clean_shuffle(duplicate_groups), ["sha256"])
        .join(digests, "left")
        .select(
            "key",
            "doc_id",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("keep_id"))
            .alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("key") == F.col("keep_key"))).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
        )
    )


def _compute_digests(fingerprint_bits: int, texts: pa.Array) -> pa.Array:
    # bytes.lower() only affects ASCII letters.
    digests = [
        hashlib.sha256(text.lower()).digest()
        for text in texts.cast("binary").to_pylist()
    ]
    prefixes = np.frombuffer(b"".join(digests), "<i8")[::4]
    unused_bits = 64 - fingerprint_bits
    columns = [pa.array(digests, pa.binary()), prefixes >> unused_bits << unused_bits]
    return pa.StructArray.from_arrays(columns, ["sha256", "fingerprint"])


def _find_duplicate_fingerprints(digests: DataFrame) -> DataFrame:
    """Return repeated fingerprints. The shard count scales with the input to keep shards small."""
    min_shards = digests.count() // _FINGERPRINTS_PER_FILTER + 1
    n_shards = max(min_shards, get_shuffle_partitions(digests.sparkSession))
    build_filters = partial(_build_partition_filters, n_shards)
    filters = tasks.map_partitions(
        digests.select("fingerprint"), build_filters, _FILTER_SCHEMA
    )
    return filters.groupBy("shard").applyInArrow(
        _find_shard_duplicates, "fingerprint long"
    )


def _build_partition_filters(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= _FINGERPRINTS_PER_FILTER:
            yield _build_shard_filters(np.concatenate(buffer), n_shards)
            buffer = []
    if buffer:
        yield _build_shard_filters(np.concatenate(buffer), n_shards)


def _build_shard_filters(fingerprints: np.ndarray, n_shards: int) -> tasks.Columns:
    shard_ids = (arrays.mix64(fingerprints) % n_shards).astype(np.int64)
    order = np.argsort(shard_ids)
    shard_starts = arrays.find_group_starts(shard_ids[order])
    filters = map(QuotientFilter.of, np.split(fingerprints[order], shard_starts[1:]))
    fields = dict(zip(QuotientFilter._fields, map(list, zip(*filters))))
    return {"shard": shard_ids[order[shard_starts]], **fields}


def _find_shard_duplicates(shard: pa.Table) -> pa.Table:
    filters = (QuotientFilter(**row) for row in shard.drop_columns("shard").to_pylist())
    fingerprints, counts = QuotientFilter.merge(filters).items()
    return pa.table({"fingerprint": fingerprints[counts > 1].view(np.int64)})


def _group_identical_texts(candidates: DataFrame) -> DataFrame:
    """Group candidates by their full normalized text and return the groups with duplicates.

    Partial aggregation means each task shuffles only one copy of each distinct text.
    """
    normalized_text = F.translate(
        "text", string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        candidates.groupBy(normalized_text.alias("text"))
        .agg(
            F.max("key").alias("keep_key"),
            F.max("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
        .withColumn("sha256", F.unhex(F.sha2("text", 256)))
        .drop("text")
    )
