"""Exact substring deduplication using seed-and-extend matching on winnowed anchors.

The anchor of a window of `min_words` words is its n-gram of `anchor_words` words with the smallest
hash. Identical windows have identical anchors, so every duplicate has a seed.

1. Seed: join each occurrence of an anchor to its first occurrence, avoiding an all-pairs join.
2. Extend: compare the words on both sides of each seed until they differ.
3. Reseed: a window that differs from the first occurrence can only duplicate another that also
   differs from it. Use these few windows as anchors themselves, so no duplicate is missed.
4. Merge: combine overlapping or adjacent matches into maximal spans and remove them from the text.

Duplicate windows within a document are removed without a join. They are excluded from anchor
selection; otherwise a word repeated a thousand times would produce a thousand anchors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup, salt, get_shuffle_partitions, spread
from centavo.distributed.materialize import materialize
from centavo.llm import arrays, frames, tasks
from centavo.llm.sieve import join_with_bloom_filter
from centavo.llm.words import Words

# Seeds are chained within blocks of this many words to limit the size of shuffled excerpts.
_CHAIN_WORDS = 256
_SAMPLED_DOCUMENTS_PER_TASK = 20

_ANCHOR_SCHEMA = "anchor long, key long, start int"
_EXCERPT_SCHEMA = "key long, start int, end int, words string"
_MATCH_SCHEMA = "key long, start int, end int, low long, high long"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position in the text. Words are split on ASCII
    whitespace, and windows are matched against the original input. `anchor_words` affects only
    performance.

    Every row is returned with its remaining `text` (spacing preserved), the original `n_words`,
    `n_removed`, and `removed_spans`: the maximal duplicate spans as zero-based word ranges. These
    overwrite existing columns of the same names. A null text stays null and has no words. Null ids
    sort first, and rows that share an id are separate documents, so one copy of a duplicated row
    is left intact.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("windows and anchors need at least one word")
    keyed_df = frames.keyed(docs)
    finder = _DuplicateSpanFinder(min_words, min(anchor_words, min_words))
    spans_df = finder.spans(keyed_df.select("key", "text"))
    doc_spans_df = spans_df.groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    joined_df = join_with_bloom_filter(
        keyed_df, frames.materialize_and_clean_shuffle(doc_spans_df), "left"
    )
    result = F.col("cut")
    return frames.restore_passthrough_columns(
        tasks.with_arrow_column(
            joined_df, "cut", _DEDUP_RESULT_SCHEMA, finder.cut, "text", "spans"
        ),
        docs,
        text=F.coalesce(result["text"], "text"),
        n_words=result["n_words"],
        n_removed=result["n_removed"],
        removed_spans=result["spans"],
    )


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    min_words: int
    anchor_words: int

    def spans(self, texts_df: DataFrame) -> DataFrame:
        """Return possibly overlapping word ranges covering windows seen in earlier documents."""
        chains_df = materialize(self._chains(self._seeds(texts_df)))
        pairs_df = _with_excerpts(chains_df, texts_df)
        matches_df = frames.materialize_and_clean_shuffle(
            tasks.map_batches(pairs_df, self._extend, _MATCH_SCHEMA)
        )

        hash_cols = ["low", "high"]
        unmatched_df = matches_df.filter(F.col("end").isNull()).drop("end")
        reseeded_df = _find_later_occurrences(
            unmatched_df, hash_cols, spread(unmatched_df, hash_cols)
        )
        extended_df = matches_df.filter(F.col("end").isNotNull()).select(
            "key", "start", "end"
        )
        return extended_df.union(
            reseeded_df.select("key", "start", F.col("start") + self.min_words)
        )

    def cut(self, texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        """Remove the given spans and any within-document duplicate windows from each text."""
        words = Words.of(texts)
        _, starts, ends = _locate_spans(spans, words)
        repeat_starts = self._echoes(words.hashes(), words.bounds)
        starts = np.append(starts, repeat_starts)
        ends = np.append(ends, repeat_starts + self.min_words)
        return _build_dedup_results(
            words, arrays.ranges_to_mask(starts, ends, len(words))
        )

    def _echoes(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return arrays.find_repeated_windows(hashes, offsets, self.min_words)[0]

    def _seeds(self, texts_df: DataFrame) -> DataFrame:
        # The sample only identifies skewed anchors to salt; it does not affect the seeds.
        sample_size = _SAMPLED_DOCUMENTS_PER_TASK * get_shuffle_partitions(
            texts_df.sparkSession
        )
        sample_df = texts_df.sample(
            sample_size / max(sample_size, texts_df.count()), seed=0
        )
        sample_anchors_df = materialize(
            tasks.map_batches(sample_df, self._winnow, _ANCHOR_SCHEMA).select("anchor")
        )
        anchors_df = tasks.map_batches(texts_df, self._winnow, _ANCHOR_SCHEMA)
        return _find_later_occurrences(
            anchors_df, ["anchor"], spread(sample_anchors_df, ["anchor"])
        )

    def _winnow(self, batch: pa.RecordBatch) -> tasks.Columns:
        words = Words.of(batch["text"])
        hashes = words.hashes()
        ngram_hashes = arrays.window_hashes(hashes, self.anchor_words)
        # Pack the position into the low 32 bits so the sliding minimum breaks ties to the left.
        minima = ngram_hashes << 32 | np.arange(len(words), dtype=np.uint64)
        width = 1
        n_candidates = self.min_words - self.anchor_words + 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima[:-step] = np.minimum(minima[:-step], minima[step:])
            width += step
        is_eligible = arrays.remaining_lengths(words.bounds) >= self.min_words
        is_eligible[self._echoes(hashes, words.bounds)] = False
        selected = minima[is_eligible]
        positions = (selected[arrays.find_group_starts(selected)] & 0xFFFFFFFF).astype(
            np.int64
        )
        row = np.searchsorted(words.bounds, positions, "right") - 1
        return {
            "anchor": ngram_hashes[positions].view(np.int64),
            "key": batch["key"].take(row),
            "start": positions - words.bounds[row],
        }

    def _chains(self, seeds_df: DataFrame) -> DataFrame:
        """Chain seeds with the same source and shift, padded to cover every window with a seed."""
        start, shift = F.col("start"), F.col("shift")
        padding = self.min_words - self.anchor_words
        return (
            seeds_df.withColumn("shift", F.col("first.start") - start)
            .groupBy(
                "key",
                F.col("first.key").alias("source"),
                "shift",
                F.floor(F.col("first.start") / _CHAIN_WORDS),
            )
            .agg(
                (F.min(start) - padding).alias("start"),
                (F.max(start) + self.min_words).alias("end"),
            )
            .select(
                "key",
                F.greatest(start, F.lit(0)).alias("start"),
                "end",
                "shift",
                "source",
                F.greatest(start + shift, F.lit(0)).alias("source_start"),
                (F.col("end") + shift).alias("source_end"),
            )
        )

    def _extend(self, batch: pa.RecordBatch) -> tasks.Columns:
        """Return full-length matches, plus unmatched windows with a 128-bit hash and null `end`."""
        target = Words.of(batch["words"])
        source = Words.of(batch["source_words"])
        start, shift, source_start = (
            batch[name].to_numpy() for name in ("start", "shift", "source_start")
        )
        row = arrays.segment_ids(target.bounds)
        positions = np.arange(len(target)) + (start - target.bounds[:-1])[row]
        source_idx = positions + (shift - source_start + source.bounds[:-1])[row]
        overlap = np.flatnonzero(
            (source_idx >= source.bounds[row]) & (source_idx < source.bounds[row + 1])
        )
        is_equal = np.zeros(len(target), bool)
        is_equal[overlap] = pc.equal(
            target.strings(overlap), source.strings(source_idx[overlap])
        )

        run_starts, run_ends = arrays.find_runs(is_equal, target.bounds)
        is_full_length = run_ends - run_starts >= self.min_words
        run_starts = run_starts[is_full_length]
        run_ends = run_ends[is_full_length]
        is_matched = arrays.ranges_to_mask(
            run_starts, run_ends - self.min_words + 1, len(target)
        )
        unmatched = np.flatnonzero(
            ~is_matched & (arrays.remaining_lengths(target.bounds) >= self.min_words)
        )

        output_idx = np.concatenate([run_starts, unmatched])
        hashes = target.hashes()
        match_ends = [
            pa.array(positions[run_ends - 1] + 1),
            pa.nulls(len(unmatched), pa.int64()),
        ]
        return {
            "key": batch["key"].take(row[output_idx]),
            "start": positions[output_idx],
            "end": pa.concat_arrays(match_ends),
            "low": arrays.window_hashes(hashes, self.min_words)[output_idx].view(
                np.int64
            ),
            "high": arrays.window_hashes(arrays.mix64(hashes), self.min_words)[
                output_idx
            ].view(np.int64),
        }


def _find_later_occurrences(
    occurrences_df: DataFrame, anchor_cols: Sequence[str], n_salts: Column
) -> DataFrame:
    """Return each later occurrence (`key`, `start`) of an anchor, with the earliest as `first`.

    Occurrences are shuffled once. A skewed anchor is salted across `n_salts` tasks, whose earliest
    occurrences are then reduced to one. The number of such anchors is bounded by the task count.
    """
    occurrence = F.struct("key", "start")
    skewed_anchor = F.col("crowded")
    running_window = (
        Window.partitionBy(*anchor_cols, "salt")
        .orderBy("key", "start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_df = frames.materialize_and_clean_shuffle(
        occurrences_df.withColumn("salt", salt(n_salts))
        .withColumn("first", F.first(occurrence).over(running_window))
        .select(
            "key",
            "start",
            "first",
            F.when(n_salts > 1, F.struct(*anchor_cols)).alias("crowded"),
        )
        .filter((F.col("first") != occurrence) | skewed_anchor.isNotNull())
    )
    earliest_df = (
        partial_df.filter(skewed_anchor.isNotNull())
        .groupBy(skewed_anchor)
        .agg(F.min("first").alias("overall"))
    )
    return (
        partial_df.join(F.broadcast(earliest_df), "crowded", "left")
        .select("key", "start", F.coalesce("overall", "first").alias("first"))
        .filter(F.col("first") != occurrence)
    )


def _with_excerpts(chains_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add the `words` and `source_words` excerpts to each chain.

    Excerpts are deduplicated across chains, so their volume is bounded by the text's length.
    """
    target_cols = ["key", "start", "end"]
    source_cols = ["source", "source_start", "source_end"]
    spans_df = (
        chains_df.select(target_cols)
        .union(chains_df.select(source_cols))
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    joined_df = join_with_bloom_filter(texts_df, materialize(spans_df))
    excerpts_df = frames.materialize_and_clean_shuffle(
        tasks.map_batches(joined_df, _extract_excerpts, _EXCERPT_SCHEMA)
    )
    source_lookup = Lookup.of(
        excerpts_df.toDF(*source_cols, "source_words"), source_cols
    )
    with_target_df = Lookup(excerpts_df, target_cols, source_lookup.n_bytes).join(
        chains_df, ways=F.lit(1)
    )
    return source_lookup.join(with_target_df, ways=spread(chains_df, source_cols))


def _extract_excerpts(batch: pa.RecordBatch) -> tasks.Columns:
    words = Words.of(batch["text"])
    spans = batch["spans"].flatten()
    row, starts, ends = _locate_spans(batch["spans"], words)
    byte_starts = words.starts[starts].tolist()
    byte_ends = words.ends[ends - 1].tolist()
    content = words.data.tobytes()
    return {
        "key": batch["key"].take(row),
        "start": spans.field("start"),
        "end": spans.field("end"),
        "words": [content[start:end] for start, end in zip(byte_starts, byte_ends)],
    }


def _locate_spans(
    spans: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its start and end word offsets within the batch."""
    row = arrays.segment_ids(arrays.list_offsets(spans))
    start, end = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    doc_starts = words.bounds[row]
    return row, doc_starts + start, np.minimum(doc_starts + end, words.bounds[row + 1])


def _build_dedup_results(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return each document's maximal duplicate spans and remaining text (null if unchanged)."""
    starts, ends = arrays.find_runs(is_removed, words.bounds)
    span_offsets = np.searchsorted(starts, words.bounds)

    deduped_texts = [None] * (len(words.bounds) - 1)
    for row in np.flatnonzero(np.diff(span_offsets)):
        doc_slice = slice(span_offsets[row], span_offsets[row + 1])
        deduped_texts[row] = _strip_spans(
            words, row, starts[doc_slice], ends[doc_slice]
        )

    doc_starts = words.bounds[arrays.segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    columns = {
        "text": pa.array(deduped_texts, pa.string()),
        "n_words": np.diff(words.bounds),
        "n_removed": arrays.segment_sums(ends - starts, span_offsets),
        "spans": arrays.to_list_array(spans, span_offsets),
    }
    return pa.record_batch(columns).to_struct_array()


def _strip_spans(words: Words, row: int, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove each span with its trailing whitespace, or leading whitespace if it ends the text."""
    parts, cursor = [], words.text_bounds[row] + 1
    for start, end in zip(starts, ends):
        parts.append(words.data[cursor : words.starts[start]])
        if end == words.bounds[row + 1]:
            return b"".join(parts).rstrip()
        cursor = words.starts[end]
    return b"".join([*parts, words.data[cursor : words.text_bounds[row + 1]]])
