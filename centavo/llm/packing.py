"""Pack documents into training sequences so that related documents share a context window.

Each window starts with a seed document and is filled with the seed's top unused BM25 neighbours
from the whole corpus. A neighbour that overflows is split, and its remainder seeds the next window
in the same chain. Many chains are built at once so that one pass over the index serves all their
seed queries. Once every document is assigned, the chains' partial windows are concatenated, so only
the last sequence of each partition needs padding.

Every seed is compared with every unused document, so the cost is quadratic in corpus size.
"""

import math
from array import array
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.distributed.lookup import get_shuffle_partitions
from centavo.distributed.settings import default_settings
from centavo.llm import arrays, bm25, frames, tasks
from centavo.llm.tokens import encoder_for, release_encoder, get_max_token_id
from centavo.sources.scratch import create_scratch_folder, scratch_scope

TOKEN = np.dtype("<u4")

LEAST_DOCUMENTS_PER_TASK = 1000
USUAL_DOCUMENTS_PER_TASK = 100_000
DOCUMENTS_PER_CHAIN = 64
# Neighbours fetched per query. A seed that exhausts them before filling its window queries again.
NEIGHBOURS_AT_ONCE = 256
_MOST_ADDED_CHAINS = 2**12
_MOST_ADDED_TASKS = 2**16
_PLACES_AT_ONCE = 2**18
# Minimum size counted per text, even an empty one, which also bounds the documents per shard.
_LEAST_BYTES = 512
_SEQUENCE_BITS = 36
# Without this, shuffle files from completed steps remain until the JVM garbage-collects the plans.
_PROMPT_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
# Without this, a small Arrow table is converted to one object per row before it is sent to tasks.
_ARROW_TO_TASKS = {"spark.sql.execution.arrow.localRelationThreshold": 0}

_SHARDS = f"shard int, {bm25.COUNTED}, tokens array<struct<number:long, doc_id:long, ids:binary>>"
_PLACE = ["number", "chain", "position"]
_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Tokenize and pack documents, each terminated by `end_id`, returning one row per chunk.

    A chunk holds `length` tokens from position `start` of document `doc_id`, which has `doc_tokens`
    tokens in total, and is placed at `offset` in `sequence_id`. `ids` stores the token ids as
    little-endian 32-bit integers. Every token belongs to exactly one chunk. Sequences have no gaps
    and hold at most `window` tokens; sequence ids are not consecutive.

    The index has one shard per roughly `shard_bytes` of text, and each shard is queried with all of
    a seed's terms. A null or empty text yields only `end_id`. Each row is a separate document, even
    if its id is null or duplicated. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    spark = docs.sparkSession
    keyed_df = frames.keyed(docs).select(
        "key", F.col("doc_id").cast("long"), frames.text_or_empty().alias("text")
    )
    doc_bytes = F.greatest(F.octet_length("text"), F.lit(_LEAST_BYTES))
    n_rows, n_bytes = keyed_df.agg(F.count("*"), F.sum(doc_bytes)).first()
    if not n_rows:
        return spark.createDataFrame([], _PIECES)
    n_shards = min(n_rows, math.ceil(n_bytes / shard_bytes))
    tokenizer_bc = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    storage_dtype = _find_smallest_dtype(spark, tokenizer_bc, end_id)
    with default_settings(spark, _PROMPT_CLEANUP):
        shards_df = _materialize_shards(
            keyed_df, n_shards, tokenizer_bc, end_id, storage_dtype
        )
    _release_encoders(spark)

    n_partitions = _choose_partition_count(n_rows, get_shuffle_partitions(spark))
    target_chains = (
        min(n_rows // DOCUMENTS_PER_CHAIN, _MOST_ADDED_CHAINS) if n_shards > 1 else 0
    )
    assignments_path = create_scratch_folder(spark, "places")
    with scratch_scope(), default_settings(spark, _PROMPT_CLEANUP | _ARROW_TO_TASKS):
        chains = _Chains(
            bm25.Index(shards_df, n_rows), max(n_partitions, target_chains), window
        )
        for assignments in chains.fill():
            spark.createDataFrame(assignments).write.parquet(
                assignments_path, mode="append"
            )
    assignments_df = spark.read.parquet(assignments_path).repartition(
        n_partitions, "number"
    )
    tokens_df = shards_df.select(F.inline("tokens")).repartition(n_partitions, "number")
    joined_df = tokens_df.join(assignments_df.hint("shuffle_hash"), "number")
    layout = _Layout.of(chains.written, n_partitions, window)
    return tasks.map_batches(joined_df, partial(layout.cut, storage_dtype), _PIECES)


def assemble_sequences(
    chunks_df: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Return the `ids`, unpadded `n_tokens` and chunk `offsets` for each `sequence_id`.

    A sequence is padded to `window` unless its length is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    n_tokens = F.col("n_tokens")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids, window * TOKEN.itemsize, F.lit(np.array(pad_id, TOKEN).tobytes())
    )
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.when(F.bit_count(n_tokens) == 1, ids).otherwise(padded_ids).alias("ids"),
            n_tokens,
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _choose_partition_count(n_rows: int, n_partitions: int) -> int:
    """Choose a partition count, exceeding `n_partitions` on large corpora to keep retries cheap."""
    target_tasks = min(math.ceil(n_rows / USUAL_DOCUMENTS_PER_TASK), _MOST_ADDED_TASKS)
    return min(
        max(n_partitions, target_tasks),
        math.ceil((n_rows + 1) / LEAST_DOCUMENTS_PER_TASK),
    )


def _find_smallest_dtype(
    spark: SparkSession, definition: Broadcast, end_id: int
) -> np.dtype:
    """Return the smallest dtype that fits every token id.

    The tokenizer is loaded in a task rather than on the driver because it uses a lot of memory.
    """
    max_id_df = tasks.map_batches(
        spark.range(0, 1, 1, 1),
        lambda _: {"id": [get_max_token_id(definition.value)]},
        "id long",
    )
    return np.min_scalar_type(max(max_id_df.collect()[0].id, end_id))


def _materialize_shards(
    rows: DataFrame,
    n_shards: int,
    definition: Broadcast,
    end_id: int,
    stored_as: np.dtype,
) -> DataFrame:
    """Materialize one row per shard.

    Sharding by hash keeps document numbering independent of the input partitioning.
    """
    sharded_df = rows.withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(n_shards)).cast("int")
    )
    counts = dict(sharded_df.groupBy("shard").count().collect())
    shard_offsets = arrays.lengths_to_offsets(
        [counts.get(shard, 0) for shard in range(n_shards)]
    )
    build_shard = partial(_build_shard, definition, end_id, stored_as, shard_offsets)
    sorted_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "key"
    )
    return frames.materialize_and_clean_shuffle(
        tasks.map_partitions(sorted_df, build_shard, _SHARDS)
    )


def _build_shard(
    definition: Broadcast,
    end_id: int,
    stored_as: np.dtype,
    firsts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    if not (shard_batches := list(batches)):
        return
    rows = pa.concat_batches(shard_batches)
    shard = rows["shard"][0].as_py()
    doc_numbers = np.arange(firsts[shard], firsts[shard + 1])
    ids = encoder_for(definition.value).encode(rows["text"])
    offsets = arrays.list_offsets(ids)
    flat_ids = np.insert(ids.flatten().to_numpy().view(TOKEN), offsets[1:], end_id)
    offsets += np.arange(len(offsets))
    ids = arrays.to_arrow_slices(
        flat_ids.astype(stored_as), offsets * stored_as.itemsize, pa.binary()
    )
    tokens = pa.StructArray.from_arrays(
        [doc_numbers, rows["doc_id"], ids], ["number", "doc_id", "ids"]
    )
    yield {
        "shard": [shard],
        **bm25.count_terms(rows["text"], doc_numbers, np.diff(offsets)),
        "tokens": arrays.to_list_array(tokens, np.array([0, len(tokens)])),
    }


def _release_encoders(spark: SparkSession) -> None:
    """Free encoder memory for the search. Best effort: workers that get no task keep theirs."""

    def release(rows: pa.RecordBatch) -> tasks.Columns:
        release_encoder()
        tasks.release_memory()
        return {"id": rows["id"]}

    n_tasks = 2 * spark.sparkContext.defaultParallelism
    tasks.map_batches(spark.range(0, n_tasks, 1, n_tasks), release, "id long").collect()


class _Chains:
    """Chains of concatenated documents, each with a current seed and a token count in `written`."""

    def __init__(self, index: bm25.Index, n_chains: int, window: int):
        self._index, self._window = index, window
        self._seeds = np.arange(n_chains) * index.n_documents // n_chains
        self._unused = np.ones(index.n_documents, bool)
        self._places = array("q")
        self.written = np.zeros(n_chains, np.int64)

    def fill(self) -> Iterator[pa.Table]:
        """Assign all documents, yielding bounded-size tables of `number`, `chain` and `position`."""
        for chain, size in enumerate(self._index.sizes(self._seeds)):
            self._take(chain, self._seeds[chain], size)
        while self._unused.any():
            if len(self._places) >= _PLACES_AT_ONCE * len(_PLACE):
                yield self._drain()
            retain_mask = self._unused.copy()
            retain_mask[self._seeds] = True
            self._index.retain(retain_mask)
            self._share(
                *self._index.neighbours(self._seeds, self._unused, NEIGHBOURS_AT_ONCE)
            )
        yield self._drain()

    def _share(self, neighbours: np.ndarray, sizes: np.ndarray) -> None:
        """Assign each chain its best unused neighbour, round-robin, until its window is full.

        A chain that exhausts its results keeps its seed for the next search rather than falling
        back to a worse match.
        """
        pending_chains = deque(range(len(self._seeds)))
        while pending_chains:
            chain = pending_chains.popleft()
            is_unused = self._unused[neighbours[chain]]
            if not is_unused[best_idx := is_unused.argmax()]:
                continue
            remaining_capacity = self._window - self.written[chain] % self._window
            self._take(chain, neighbours[chain, best_idx], sizes[chain, best_idx])
            if sizes[chain, best_idx] < remaining_capacity:
                pending_chains.append(chain)
            else:
                self._seeds[chain] = neighbours[chain, best_idx]

    def _take(self, chain: int, number: int, size: int) -> None:
        self._unused[number] = False
        self._places.extend((number, chain, self.written[chain]))
        self.written[chain] += size

    def _drain(self) -> pa.Table:
        assignments, self._places = np.asarray(self._places), array("q")
        return pa.table(list(assignments.reshape(-1, len(_PLACE)).T), _PLACE)


@dataclass(frozen=True)
class _Layout:
    """Placement of chains within partitions.

    Stores each chain's partition, its number of tokens in full windows, and the start offsets of
    those windows and of its remainder within the partition.
    """

    window: int
    parts: np.ndarray
    full: np.ndarray
    full_starts: np.ndarray
    rest_starts: np.ndarray

    @classmethod
    def of(cls, chain_lengths: np.ndarray, n_partitions: int, window: int) -> "_Layout":
        """Lay out each partition with its chains' full windows first, then their partial ones."""
        partition_ids = np.arange(len(chain_lengths)) % n_partitions
        remainders = chain_lengths % window
        lengths = np.stack([chain_lengths - remainders, remainders])
        starts = np.empty_like(lengths)
        for partition_id in range(n_partitions):
            chain_slice = np.s_[:, partition_id::n_partitions]
            starts[chain_slice] = arrays.lengths_to_offsets(
                lengths[chain_slice].ravel()
            )[:-1].reshape(2, -1)
        return cls(window, partition_ids, lengths[0], *starts)

    def cut(self, stored_as: np.dtype, rows: pa.RecordBatch) -> tasks.Columns:
        """Split documents at window boundaries, first within their chain, then their partition."""
        doc_lengths = (
            pc.binary_length(rows["ids"]).to_numpy().astype(np.int64)
            // stored_as.itemsize
        )
        doc_indices, positions, lengths = self._split(
            rows["position"].to_numpy(), doc_lengths
        )
        chains = rows["chain"].to_numpy()[doc_indices]
        remainder_offsets = positions - self.full[chains]
        partition_positions = np.where(
            remainder_offsets < 0,
            self.full_starts[chains] + positions,
            self.rest_starts[chains] + remainder_offsets,
        )
        range_indices, positions, lengths = self._split(partition_positions, lengths)
        doc_indices = doc_indices[range_indices]
        chunk_offsets = arrays.lengths_to_offsets(lengths)
        sequence_indices, sequence_offsets = np.divmod(positions, self.window)
        flat_ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), stored_as).astype(
            TOKEN
        )
        return {
            "doc_id": rows["doc_id"].take(doc_indices),
            "start": chunk_offsets[:-1]
            - arrays.lengths_to_offsets(doc_lengths)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": (self.parts[chains[range_indices]] << _SEQUENCE_BITS)
            + sequence_indices,
            "offset": sequence_offsets,
            "ids": arrays.to_arrow_slices(
                flat_ids, chunk_offsets * TOKEN.itemsize, pa.binary()
            ),
        }

    def _split(self, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split ranges at window boundaries; return each chunk's range index, start and length."""
        ends = starts + lengths
        first_window = starts // self.window
        n_chunks = (ends - 1) // self.window - first_window + 1
        range_indices = arrays.segment_ids(arrays.lengths_to_offsets(n_chunks))
        window_starts = arrays.concat_ranges(first_window, n_chunks) * self.window
        chunk_starts = np.maximum(starts[range_indices], window_starts)
        return (
            range_indices,
            chunk_starts,
            np.minimum(ends[range_indices], window_starts + self.window) - chunk_starts,
        )
