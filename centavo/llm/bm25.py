"""A sharded BM25 inverted index for top-k similar document search over a corpus.

Weights use corpus-wide statistics. Each shard scores a batch of seeds (query documents) on all
their terms, and the per-shard results are merged, which is equivalent to an exhaustive search.
Scores are float32. Ties go to the document whose ID comes soonest after the seed's.
"""

import math
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centavo.distributed.materialize import materialize
from centavo.llm import arrays, tasks
from centavo.llm.words import Words
from centavo.sources import folders
from centavo.sources.scratch import create_scratch_folder

_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75

# These limit task memory and choose between the equivalent dense and sparse scoring paths.
_SEEDS_AT_ONCE = 128
_DOCUMENTS_AT_ONCE = 256
_PAIRS_AT_ONCE = 2**17
_DENSE_CELLS = 2**22
_DENSE_SPEEDUP = 300
_SHARDS_PER_TASK = 64
_SEEDS_PER_QUERY = 2**12
_TERMS_PER_QUERY = 2**23
_TERMS_AT_ONCE = 2**20
# Compact the shards once at most this fraction of their documents is still needed.
_REWRITTEN_AT = 0.75
# Safety factor on upper bounds, larger than the rounding error of a float32 sum.
_ROUNDING_ROOM = 1.002

# A rank is a packed sort key: score in the high bits, ID distance from the seed in the low bits.
_NUMBER_BITS = 32
_NUMBER_MASK = 2**_NUMBER_BITS - 1
_NO_RANK = -1

_TO_TERMS = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

_ARRAYS = {
    "numbers": np.dtype("<i8"),
    "sizes": np.dtype("<i8"),
    "terms": np.dtype("<i8"),
    "n_postings": np.dtype("<i4"),
    "documents": np.dtype("<i4"),
    "weights": np.dtype("<f4"),
    "holders": np.dtype("<i8"),
}
_SHARD = ", ".join(f"{name} binary" for name in _ARRAYS)
COUNTED = f"{_SHARD}, n_words long"
_NO_VALUES = arrays.compress(np.empty(0))
_VOCABULARY = "shard int, place int, term long, holders int"
_QUERY_ARRAYS = {
    "seeds": np.dtype("<i8"),
    "terms": np.dtype("<i8"),
    "n_askers": np.dtype("<i4"),
    "askers": np.min_scalar_type(_SEEDS_PER_QUERY),
}
_QUERY = ", ".join(f"{name} binary" for name in _QUERY_ARRAYS)
# Queries and results are keyed by `first`, the index of their first seed among all seeds.
_QUERIES = f"first int, query struct<{_QUERY}>"
_ANSWERS = "first int, ranks binary, sizes binary"


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring ASCII case and punctuation."""
    words = Words.of(texts, _TO_TERMS)
    return words.hashes(), words.bounds


def count_terms(
    texts: pa.Array, numbers: np.ndarray, sizes: np.ndarray
) -> tasks.Columns:
    """Build a shard's `COUNTED` row from ascending IDs (`numbers`) and arbitrary `sizes`."""
    shard = Shard.of(texts, numbers, sizes)
    return {**shard.as_row(), "n_words": [int(shard.weights.sum(dtype=float))]}


@dataclass(frozen=True)
class Query:
    """The distinct `terms` of a batch of `seeds`. `askers` holds each term's seed indices."""

    seeds: np.ndarray
    terms: np.ndarray
    n_askers: np.ndarray
    askers: np.ndarray

    @classmethod
    def of(cls, seeds: np.ndarray, terms: pa.ListArray) -> "Query":
        """Build a query from all terms of each seed."""
        vocabulary, codes = _dictionary_encode(terms.flatten().to_numpy())
        entries = codes << 32 | arrays.segment_ids(arrays.list_offsets(terms))
        entries.sort()
        seed_indices = entries.astype(np.min_scalar_type(len(seeds)))
        return cls(seeds, vocabulary, np.bincount(codes), seed_indices)

    @classmethod
    def joined(cls, parts: list["Query"]) -> "Query":
        """Merge several queries into one, preserving seed order."""
        if len(parts) == 1:
            return parts[0]
        seeds = np.concatenate([part.seeds for part in parts])
        terms = np.sort(np.concatenate([part.terms for part in parts]))
        terms = terms[arrays.find_group_starts(terms)]
        codes = [np.searchsorted(terms, part.terms) for part in parts]
        seed_counts = np.zeros(len(terms), np.int64)
        for part, part_codes in zip(parts, codes):
            seed_counts[part_codes] += part.n_askers
        seed_indices = np.empty(seed_counts.sum(), np.min_scalar_type(len(seeds)))
        write_offsets = arrays.lengths_to_offsets(seed_counts)
        seed_offset = 0
        for part, part_codes in zip(parts, codes):
            shifted = part.askers.astype(seed_indices.dtype) + seed_offset
            seed_indices[
                arrays.concat_ranges(write_offsets[part_codes], part.n_askers)
            ] = shifted
            write_offsets[part_codes] += part.n_askers
            seed_offset += len(part.seeds)
        return cls(seeds, terms, seed_counts, seed_indices)

    @classmethod
    def from_struct(cls, fields: dict[str, bytes]) -> "Query":
        """Deserialize a query written by `as_struct`."""
        return cls(**_decompress_arrays(fields, _QUERY_ARRAYS))

    def as_struct(self) -> dict[str, bytes]:
        """Serialize the query to a struct of compressed binary fields."""
        return {
            name: arrays.compress(getattr(self, name).astype(dtype, copy=False))
            for name, dtype in _QUERY_ARRAYS.items()
        }

    def askers_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the seed indices for the given term codes, with per-term offsets."""
        _, byte_offsets, data = self._by_term.take(codes).buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int32, len(codes) + 1)
            // self.askers.itemsize
        )
        return (
            np.frombuffer(data, self.askers.dtype, offsets[-1]).astype(np.intp),
            offsets,
        )

    @cached_property
    def _by_term(self) -> pa.Array:
        """Each term's seed indices as one binary value, so they can be copied in bulk."""
        byte_offsets = arrays.lengths_to_offsets(self.n_askers) * self.askers.itemsize
        return arrays.to_arrow_slices(self.askers, byte_offsets, pa.binary())


@dataclass(frozen=True)
class Shard:
    """Posting lists for a subset of documents. A posting is an index into `numbers` and a weight.

    `holders` is each term's document frequency. In an `Index`, it is counted across all shards.
    """

    numbers: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    n_postings: np.ndarray
    documents: np.ndarray
    weights: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, numbers: np.ndarray, sizes: np.ndarray) -> "Shard":
        """Build a shard whose weights are raw term frequencies."""
        hashes, offsets = hash_terms(texts)
        terms, codes = _dictionary_encode(hashes.view(np.int64))
        entries = codes << 32 | arrays.segment_ids(offsets)
        entries.sort()
        starts = arrays.find_group_starts(entries)
        term_freqs = np.diff(starts, append=len(entries)).astype(np.float32)
        n_postings = np.bincount(entries[starts] >> 32).astype(np.int32)
        doc_indices = entries[starts].astype(np.int32)
        return cls(
            numbers,
            sizes,
            terms,
            n_postings,
            doc_indices,
            term_freqs,
            holders=n_postings,
        )

    def weighted(self, holders: np.ndarray, n_documents: int, n_words: int) -> "Shard":
        """Convert term frequencies to BM25 weights using corpus totals and document frequencies."""
        term_freqs = self.weights
        idf = np.log1p((n_documents - holders + 0.5) / (holders + 0.5))
        relative_length = (
            np.bincount(self.documents, term_freqs) * n_documents / max(n_words, 1)
        )
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_length
        )
        saturated_tf = (
            term_freqs * (_SATURATION + 1) / (term_freqs + length_norm[self.documents])
        )
        weights = idf.repeat(self.n_postings) * saturated_tf
        return replace(self, weights=weights.astype(np.float32))

    def only(self, kept: np.ndarray) -> "Shard":
        """Filter the shard by a document mask, leaving document frequencies unchanged."""
        posting_mask = kept[self.documents]
        n_postings = arrays.segment_sums(
            posting_mask, arrays.lengths_to_offsets(self.n_postings)
        )
        term_mask = n_postings > 0
        return Shard(
            self.numbers[kept],
            self.sizes[kept],
            self.terms[term_mask],
            n_postings[term_mask],
            (kept.cumsum() - 1)[self.documents[posting_mask]],
            self.weights[posting_mask],
            self.holders[term_mask],
        )

    def heaviest_first(self) -> "Shard":
        """Sort documents by descending total weight of frequent terms to tighten score bounds."""
        is_frequent = self.n_postings * math.sqrt(_DENSE_SPEEDUP) > len(self.numbers)
        weights = self.weights * is_frequent.repeat(self.n_postings)
        order = np.argsort(
            -np.bincount(self.documents, weights, len(self.numbers)), kind="stable"
        )
        remapped = np.argsort(order).astype(np.int32).take(self.documents)
        return replace(
            self,
            numbers=self.numbers[order],
            sizes=self.sizes[order],
            documents=remapped,
        )

    def as_row(self) -> dict[str, list[bytes]]:
        """Serialize the shard to one row of compressed binary columns."""
        return {
            name: [arrays.compress(getattr(self, name).astype(dtype))]
            for name, dtype in _ARRAYS.items()
        }

    def describe(self, doc_ids: np.ndarray) -> tasks.Columns:
        """Return `number`, `size` and distinct `terms` for the `doc_ids` found in this shard."""
        doc_mask = np.isin(self.numbers, doc_ids)
        postings = np.flatnonzero(doc_mask[self.documents])
        postings = postings[np.argsort(self.documents[postings], kind="stable")]
        terms = self.terms[np.searchsorted(self.n_postings.cumsum(), postings, "right")]
        n_terms = np.bincount(self.documents[postings], minlength=len(doc_mask))[
            doc_mask
        ]
        return {
            "number": self.numbers[doc_mask],
            "size": self.sizes[doc_mask],
            "terms": arrays.to_list_array(terms, arrays.lengths_to_offsets(n_terms)),
        }

    def scores(
        self, query: Query, unused: np.ndarray, thresholds: np.ndarray | float = 0
    ) -> Iterator[np.ndarray]:
        """Yield a seed-by-document matrix of BM25 scores for each block of `unused` documents.

        Terms shared by many seeds and documents are scored by dense matrix multiplication. The
        rest are scored by adding each posting's weight for every seed that contains the term.

        A seed's row is pruned (left at zero) if no document in the block could reach its threshold
        even if all dense terms matched. The caller may raise `thresholds` between blocks.
        """
        n_seeds = len(query.seeds)
        n_candidates = int(unused.sum())
        doc_offsets, codes, weights = self._by_document(query.terms, unused)
        n_pairs = query.n_askers * np.bincount(codes, minlength=len(query.terms))
        dense_terms = _find_dense_terms(n_pairs, n_seeds, n_candidates)
        dense_index = np.full(len(query.terms), -1, np.int32)
        dense_index[dense_terms] = np.arange(len(dense_terms))
        query_matrix = np.zeros((n_seeds, len(dense_terms)), np.float32)
        seed_indices, term_offsets = query.askers_of(dense_terms)
        query_matrix.ravel()[
            seed_indices * len(dense_terms) + arrays.segment_ids(term_offsets)
        ] = 1
        buffer = np.empty((min(n_candidates, _DOCUMENTS_AT_ONCE), n_seeds))

        for start in range(0, n_candidates, _DOCUMENTS_AT_ONCE):
            block = doc_offsets[start : start + _DOCUMENTS_AT_ONCE + 1]
            span = slice(block[0], block[-1])
            docs = arrays.segment_ids(block)
            cols = dense_index.take(codes[span])
            # Sparse terms have index -1, so they are written to an extra column that is dropped.
            doc_matrix = np.zeros((len(block) - 1, len(dense_terms) + 1), np.float32)
            doc_matrix[docs, cols] = weights[span]
            doc_matrix, sums, sparse = (
                doc_matrix[:, :-1],
                buffer[: len(doc_matrix)],
                np.flatnonzero(cols < 0),
            )
            _sum_postings(
                sums, query, docs[sparse], codes[span][sparse], weights[span][sparse]
            )
            active_seeds = np.flatnonzero(_upper_bounds(sums, doc_matrix) >= thresholds)
            totals = doc_matrix @ query_matrix[active_seeds].T
            for total, sparse_sums in zip(totals, sums):
                total[:] = sparse_sums[active_seeds] + total
            scores = np.zeros((n_seeds, len(doc_matrix)), np.float32)
            scores[active_seeds] = totals.T
            yield scores

    def _by_document(
        self, terms: np.ndarray, unused: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return unused documents' postings for `terms` in CSR form: offsets, codes and weights."""
        indices = np.searchsorted(terms, self.terms)
        in_query = (np.append(terms, 0)[indices] == self.terms) & (indices < len(terms))
        entries = np.flatnonzero(
            in_query.repeat(self.n_postings) & unused.take(self.documents)
        )
        entries |= self.documents.take(entries).astype(np.int64) << 32
        entries.sort()
        offsets = np.searchsorted(
            entries, np.flatnonzero(np.append(unused, True)) << 32
        )
        entries &= 2**32 - 1
        codes = indices.astype(np.int32).repeat(self.n_postings)
        return offsets, codes.take(entries), self.weights.take(entries)


class Index:
    """Persisted shards of documents with zero-based IDs. A single shard is searched on the driver.

    Shards store term frequencies, which take a tenth of the space of weights. Weights are computed
    on read.
    """

    def __init__(self, term_counts: DataFrame, n_documents: int):
        """Build the index from a materialized table with the `COUNTED` columns for each `shard`."""
        if n_documents > _NUMBER_MASK:
            raise ValueError(f"an index holds at most {_NUMBER_MASK} documents")
        self.n_documents = n_documents
        self._context = term_counts.sparkSession.sparkContext
        n_shards, n_words = term_counts.agg(F.count("*"), F.sum("n_words")).first()
        self._weigh = lambda shard: shard.weighted(shard.holders, n_documents, n_words)
        postings = term_counts.drop("holders").repartition(n_shards, "shard")
        totals = materialize(_compute_doc_frequencies(term_counts)).repartition(
            n_shards, "shard"
        )
        joined = postings.join(totals.hint("shuffle_hash"), "shard", "left")
        doc_freqs = F.coalesce(
            "holders", F.lit(_NO_VALUES)
        )  # a shard may have no terms
        self._n_tasks = max(
            self._context.defaultParallelism, -(-n_shards // _SHARDS_PER_TASK)
        )
        self._n_stored = n_documents
        self._store(joined.withColumn("holders", doc_freqs).select(*_ARRAYS))
        self._lone = None
        if n_shards == 1:
            self._lone = self._weigh(
                next(_read_shards(self._stored.toArrow().to_batches()))
            )

    def retain(self, keep_mask: np.ndarray) -> None:
        """Allow compaction to drop documents outside `keep_mask`, which must not be queried again.

        Later searches read less data, and scores for the remaining documents are unchanged.
        """
        n_retained = np.count_nonzero(keep_mask)
        if self._lone or n_retained > _REWRITTEN_AT * self._n_stored:
            return
        old_folder = self._folder
        bitmap = self._context.broadcast(np.packbits(keep_mask))

        def compact_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.Columns]:
            for shard in _read_shards(batches):
                if (doc_mask := _is_bit_set(bitmap.value, shard.numbers)).any():
                    yield shard.only(doc_mask).as_row()

        try:
            self._store(tasks.map_partitions(self._stored, compact_shards, _SHARD))
        finally:
            bitmap.destroy()
        self._n_stored = n_retained
        folders.remove(self._stored.sparkSession, old_folder)

    def sizes(self, numbers: np.ndarray) -> np.ndarray:
        """Return the sizes of the given documents, in input order."""
        if self._lone:
            return self._lone.sizes[np.searchsorted(self._lone.numbers, numbers)]
        docs = (
            self._describe(np.unique(numbers)).drop("terms").toArrow().sort_by("number")
        )
        return docs["size"].to_numpy()[
            np.searchsorted(docs["number"].to_numpy(), numbers)
        ]

    def neighbours(
        self, seeds: np.ndarray, unused: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and sizes of each seed's top `depth` unused documents, best first."""
        depth = min(depth, np.count_nonzero(unused))
        seeds, inverse = np.unique(seeds, return_inverse=True)
        if self._lone:
            query = Query.of(seeds, self._lone.describe(seeds)["terms"])
            blocks = [
                (
                    0,
                    *_select_top_k(
                        *_search([self._lone], query, np.packbits(unused), depth), depth
                    ),
                )
            ]
        else:
            blocks = self._search_all(seeds, np.packbits(unused), depth)
        doc_ids, sizes = np.empty((2, len(seeds), depth), np.int64)
        for start, ranks, block_sizes in blocks:
            rows = slice(start, start + len(ranks))
            doc_ids[rows], sizes[rows] = (
                _flip_tiebreak_bits(seeds[rows, None], ranks),
                block_sizes,
            )
        return doc_ids[inverse], sizes[inverse]

    def _store(self, shards: DataFrame) -> None:
        """Write one file per shard so that a reading task does not load many shards at once."""
        self._folder = create_scratch_folder(shards.sparkSession, "index")
        path = f"{self._folder}/shards"
        shards.write.option("maxRecordsPerFile", 1).parquet(path, compression="none")
        self._stored = (
            shards.sparkSession.read.schema(_SHARD)
            .parquet(path)
            .coalesce(self._n_tasks)
        )

    def _describe(self, numbers: np.ndarray) -> DataFrame:
        """Return each document's `size`, distinct `terms` and index in the ascending `numbers`."""

        def describe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.Columns]:
            for shard in _read_shards(batches):
                docs = shard.describe(numbers)
                yield {"place": np.searchsorted(numbers, docs["number"]), **docs}

        pruned_columns = dict.fromkeys(["weights", "holders"], F.lit(_NO_VALUES))
        schema = "place int, number long, size long, terms array<long>"
        return tasks.map_partitions(
            self._stored.withColumns(pruned_columns), describe_partition, schema
        )

    def _queries(self, seeds: np.ndarray) -> DataFrame:
        """Build size-limited queries covering all terms of `seeds`, which must be ascending."""
        n_groups = math.ceil(len(seeds) / _SEEDS_PER_QUERY)
        group = (F.col("place") / _SEEDS_PER_QUERY).cast("int")
        partitioned = (
            self._describe(seeds)
            .repartitionById(n_groups, group)
            .sortWithinPartitions("place")
        )
        return tasks.map_partitions(
            partitioned, partial(_build_queries, _TERMS_PER_QUERY), _QUERIES
        )

    def _search_all(
        self, seeds: np.ndarray, unused_bits: np.ndarray, depth: int
    ) -> Iterator[tuple]:
        """Run every query against every shard on the executors and collect only merged results."""
        bitmap = self._context.broadcast(unused_bits)
        try:
            # The shuffle ensures queries are built once, not by every task that reads them.
            queries = self._queries(seeds).repartition(1)
            pairs = queries.hint("shuffle_replicate_nl").crossJoin(self._stored)
            run_queries = partial(_run_queries, bitmap, depth, self._weigh)
            results = tasks.map_partitions(pairs, run_queries, _ANSWERS)
            n_tasks = min(
                math.ceil(len(seeds) / _SEEDS_AT_ONCE), self._context.defaultParallelism
            )
            block = (F.col("first") / _SEEDS_AT_ONCE).cast("int")
            partitioned = results.repartitionById(n_tasks, block % n_tasks)
            merged = tasks.map_partitions(
                partitioned, partial(_merge_results, depth), _ANSWERS
            ).toArrow()
        finally:
            bitmap.destroy()
        return _read_results(merged.to_batches(), depth)


def _compute_doc_frequencies(term_counts: DataFrame) -> DataFrame:
    """Compute corpus-wide document frequencies (`holders`) for the terms of each `shard`."""

    def explode_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for batch in batches:
            for row in batch.to_pylist():
                shard_id = row.pop("shard")
                fields = _decompress_arrays(row)
                indices = np.arange(len(fields["terms"]), dtype=np.int32)
                yield {
                    "shard": np.full_like(indices, shard_id),
                    "place": indices,
                    "term": fields["terms"],
                    "holders": fields["n_postings"],
                }

    def pack_doc_frequencies(terms: pa.Table) -> pa.Table:
        doc_freqs = arrays.compress(terms.sort_by("place")["holders"].to_numpy())
        return pa.table({"shard": terms["shard"][:1], "holders": [doc_freqs]})

    shard_terms = term_counts.select("shard", "terms", "n_postings")
    doc_freq = F.sum("holders").over(Window.partitionBy("term"))
    return (
        tasks.map_partitions(shard_terms, explode_vocabulary, _VOCABULARY)
        .select("shard", "place", doc_freq.alias("holders"))
        .groupBy("shard")
        .applyInArrow(pack_doc_frequencies, "shard int, holders binary")
    )


def _dictionary_encode(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input hash's index into them."""
    encoded = pa.array(hashes).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()]


def _find_dense_terms(
    n_pairs: np.ndarray, n_seeds: int, n_candidates: int
) -> np.ndarray:
    """Find terms with enough seed-document pairs that dense scoring is cheaper."""
    frequent = np.flatnonzero(
        n_pairs * _DENSE_SPEEDUP > (n_seeds + _SEEDS_AT_ONCE) * n_candidates
    )
    max_terms = _DENSE_CELLS // max(n_seeds, _DOCUMENTS_AT_ONCE)
    return frequent[np.argsort(-n_pairs[frequent], kind="stable")[:max_terms]]


def _sum_postings(
    sums: np.ndarray,
    query: Query,
    rows: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Fill `sums` with the total matching weight per document and seed. `rows` must be sorted."""
    sums.fill(0)
    chunk_starts = arrays.find_group_starts(
        query.n_askers.take(codes).cumsum() // _PAIRS_AT_ONCE
    )
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
        seed_indices, offsets = query.askers_of(codes[chunk])
        pair_weights = weights[chunk].astype(float).repeat(np.diff(offsets))
        row_starts = arrays.find_group_starts(rows[chunk])
        starts = offsets[row_starts].tolist()
        for row, span in zip(
            rows[chunk][row_starts].tolist(), map(slice, starts, [*starts[1:], None])
        ):
            np.add.at(sums[row], seed_indices[span], pair_weights[span])


def _upper_bounds(sparse_sums: np.ndarray, dense_weights: np.ndarray) -> np.ndarray:
    """Return an upper bound on each seed's best score, assuming every dense term matches."""
    max_scores = np.zeros(sparse_sums.shape[1])
    for doc_sums, dense_total in zip(sparse_sums, dense_weights.sum(1, dtype=float)):
        np.maximum(max_scores, doc_sums + dense_total, out=max_scores)
    return max_scores * _ROUNDING_ROOM


def _is_bit_set(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (bitmap[numbers >> 3] & (128 >> (numbers & 7))) > 0


def _decompress_arrays(
    row: dict[str, bytes], dtypes: dict = _ARRAYS
) -> dict[str, np.ndarray]:
    return {name: arrays.decompress(data, dtypes[name]) for name, data in row.items()}


def _read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for row in batch.to_pylist():
            yield Shard(**_decompress_arrays(row))


def _flip_tiebreak_bits(seeds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Convert document IDs to the low bits of a rank, or the reverse.

    Tie-breaking depends on the seed, so seeds with many duplicates do not all pick the same ones.
    """
    return (seeds - values) & _NUMBER_MASK


def _search(
    shards: Iterable[Shard], query: Query, unused_bits: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's top `depth` ranks across `shards` and the document sizes, unsorted."""
    top_k = _TopKBuffer(query.seeds, depth)
    seen = [np.array([[_NUMBER_MASK], [0]])]
    for shard in map(Shard.heaviest_first, shards):
        unused = _is_bit_set(unused_bits, shard.numbers)
        if not unused.any():
            continue
        doc_ids = shard.numbers[unused]
        seen.append(np.stack([doc_ids, shard.sizes[unused]]))
        block_starts = range(0, len(doc_ids), _DOCUMENTS_AT_ONCE)
        for start, scores in zip(
            block_starts, shard.scores(query, unused, top_k.floors)
        ):
            top_k.admit(scores, doc_ids[start : start + _DOCUMENTS_AT_ONCE])
    top_ranks = top_k.best()
    doc_ids, sizes = np.hstack(seen)
    order = np.argsort(doc_ids)
    indices = np.searchsorted(
        doc_ids[order], _flip_tiebreak_bits(query.seeds[:, None], top_ranks)
    )
    return top_ranks, sizes[order][indices]


class _TopKBuffer:
    """A buffer of candidate ranks with one row per seed, pruned to the top `depth` when full."""

    def __init__(self, seeds: np.ndarray, depth: int):
        self._seeds = seeds
        self._ranks = np.full((len(seeds), _DOCUMENTS_AT_ONCE + depth), _NO_RANK)
        self._n_free = np.full(len(seeds), self._ranks.shape[1])
        self._least = np.zeros(len(seeds), np.int32)

    @property
    def floors(self) -> np.ndarray:
        """A live view of each seed's score threshold, which `depth` documents have reached."""
        return self._least.view(np.float32)

    def admit(self, scores: np.ndarray, numbers: np.ndarray) -> None:
        """Add the documents in a block that meet each seed's score threshold."""
        # Non-negative floats sort in the same order as their bit patterns.
        bits = scores.view(np.int32)
        rows, columns = np.divmod(
            np.flatnonzero(bits >= self._least[:, None]), len(numbers)
        )
        counts = np.bincount(rows, minlength=len(bits))
        self._cut(np.flatnonzero(counts > self._n_free))
        self._n_free -= counts
        high = bits[rows, columns].astype(np.int64) << _NUMBER_BITS
        slots = arrays.concat_ranges(self._n_free, counts)
        self._ranks[rows, slots] = high | _flip_tiebreak_bits(
            self._seeds[rows], numbers[columns]
        )

    def best(self) -> np.ndarray:
        """Return each seed's top `depth` ranks, unsorted."""
        self._ranks.partition(_DOCUMENTS_AT_ONCE)
        return self._ranks[:, _DOCUMENTS_AT_ONCE:]

    def _cut(self, rows: np.ndarray) -> None:
        ranks = self._ranks[rows]
        ranks.partition(_DOCUMENTS_AT_ONCE)
        self._ranks[rows], self._n_free[rows] = ranks, _DOCUMENTS_AT_ONCE
        self._least[rows] = ranks[:, _DOCUMENTS_AT_ONCE] >> _NUMBER_BITS


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def _chunk_seeds(
    seeds: Iterator[pa.RecordBatch], most_terms: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split rows into consecutive chunks, ending each once its term count reaches `most_terms`."""

    def iter_chunk(head: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n_terms = 0
        for row in chain([head], seeds):
            yield row
            n_terms += len(row["terms"][0])
            if n_terms >= most_terms:
                return

    return map(iter_chunk, seeds)


def _build_queries(
    most_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Build queries for consecutive seeds in parts, as hashes use more memory than seed indices."""

    def build_subqueries(rows: Iterator[pa.RecordBatch]) -> Iterator[Query]:
        for subchunk in _chunk_seeds(rows, _TERMS_AT_ONCE):
            seeds = pa.concat_batches(list(subchunk))
            yield Query.of(seeds["number"].to_numpy(), seeds["terms"])

    for chunk in _chunk_seeds(_iter_rows(batches), most_terms):
        head = next(chunk)
        query = Query.joined(list(build_subqueries(chain([head], chunk))))
        yield {"first": head["place"], "query": [query.as_struct()]}


def _run_queries(
    unused_bits: Broadcast,
    depth: int,
    weigh: Callable[[Shard], Shard],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    """Yield results for (query, shard) rows, searching consecutive rows of a query together."""
    tasks.release_memory()
    for seed_offset, pairs in groupby(
        _iter_rows(batches), lambda pair: pair["first"][0].as_py()
    ):
        head = next(pairs)
        query = Query.from_struct(head["query"][0].as_py())
        shards = _read_shards(
            pair.select(list(_ARRAYS)) for pair in chain([head], pairs)
        )
        ranks, sizes = _search(map(weigh, shards), query, unused_bits.value, depth)
        for start in range(0, len(ranks), _SEEDS_AT_ONCE):
            rows = slice(start, start + _SEEDS_AT_ONCE)
            yield _build_result_row(seed_offset + start, ranks[rows], sizes[rows])


def _merge_results(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Merge partial results into each seed's top `depth`, dropping the scores once sorted."""
    merged = {}
    for seed_offset, *candidates in _read_results(batches, depth):
        if seed_offset in merged:
            candidates = map(np.hstack, zip(merged[seed_offset], candidates))
        merged[seed_offset] = _select_top_k(*candidates, depth)
    for seed_offset, (ranks, sizes) in merged.items():
        yield _build_result_row(seed_offset, ranks & _NUMBER_MASK, sizes)


def _select_top_k(ranks: np.ndarray, sizes: np.ndarray, depth: int) -> list[np.ndarray]:
    order = np.argsort(-ranks)[:, :depth]
    return [np.take_along_axis(values, order, 1) for values in (ranks, sizes)]


def _build_result_row(
    first: int, ranks: np.ndarray, sizes: np.ndarray
) -> tasks.Columns:
    ranks, sizes = (arrays.compress(values.ravel()) for values in (ranks, sizes))
    return {"first": [first], "ranks": [ranks], "sizes": [sizes]}


def _read_results(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["first"], _decompress_matrix(
                row["ranks"], depth
            ), _decompress_matrix(row["sizes"], depth)


def _decompress_matrix(values: bytes, depth: int) -> np.ndarray:
    return arrays.decompress(values, np.dtype(np.int64)).reshape(-1, depth)
