"""Word-based language identification with backoff to progressively shorter character n-grams.

A word is a lowercased run of letters. If it is in any language's vocabulary, each language scores
it by its log frequency in that language. An out-of-vocabulary word gets the mean score of its
longest character n-grams seen in any language. The predicted language has the highest total score
over all words in the text.

The model stores every word and n-gram in materialized tables and broadcasts only the most common
words. For most texts, these give one language a margin too large for the other words to affect.
The remaining texts look up their other words with a join, so the broadcast never changes a result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup, lookup
from centavo.distributed.materialize import materialize
from centavo.llm import arrays, frames, tasks
from centavo.llm.words import Words

UNDETERMINED = "und"

# A feature's `order` is its n-gram length, or this sentinel for a whole word.
_WORD_ORDER = 0

# Smoothing: an unseen feature is treated as this many times rarer than the rarest of its order.
_UNSEEN_FACTOR = 10

# Gains are fixed-point integers so that sums do not depend on the order of addition.
_UNITS_PER_NAT = 2**24
_UNITS_PER_LEVEL = _UNITS_PER_NAT // 64

# Above this margin, the top language's probability rounds to 1 in double precision.
_DECISIVE_MARGIN = 50 * _UNITS_PER_NAT


@dataclass(frozen=True)
class CommonWords:
    """Common word hashes, their per-language gains, and an upper bound on any other word's gain."""

    features: np.ndarray
    gains: pa.ListArray
    n_languages: int
    largest_other_gain: int

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in `features`, or -1 if it is missing."""
        return self._index.get_indexer(_hash_features(words, _WORD_ORDER)[1])

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language scores from common words, and its rare word count."""
        vocabulary, codes, offsets = _tokenize_words(texts)
        indices = self.places(vocabulary)
        matched_gains = self.gains.take(pa.array(indices, mask=indices < 0))
        word_ids = arrays.segment_ids(arrays.list_offsets(matched_gains))
        lang_ids, gains = (
            field.to_numpy() for field in matched_gains.flatten().flatten()
        )
        scores = np.zeros((len(texts), self.n_languages), np.int64)
        for lang_id in np.unique(lang_ids):
            word_gains = np.zeros(len(vocabulary), np.int32)
            word_gains[word_ids[lang_ids == lang_id]] = gains[lang_ids == lang_id]
            scores[:, lang_id] = arrays.segment_sums(word_gains[codes], offsets)
        return scores, arrays.counts((indices < 0)[codes], offsets)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)


@dataclass(frozen=True)
class LanguageModel:
    """Materialized `words` and `grams` lookups from each `feature` to its per-language `gains`.

    A gain is a feature's log frequency minus that of an unseen feature, and is stored only for
    languages in which the feature occurs. Languages are identified by their index in `languages`.
    """

    languages: list[str]
    longest_gram: int
    words: Lookup
    grams: Lookup
    common: CommonWords


def train(
    labelled_df: DataFrame, longest_gram: int = 5, broadcast_gains: int = 1_000_000
) -> LanguageModel:
    """Train a model by counting all words and n-grams of each full `text` per `lang`, unpruned.

    At most `broadcast_gains` frequencies are broadcast, which affects only the cost of `identify`.
    Rows with no language or no letters are skipped, duplicate rows are counted each time, and other
    columns are ignored.
    """
    df = (
        frames.alias_passthrough_columns(labelled_df, "lang", "text")
        .select("lang", "text")
        .dropna()
    )
    word_counts_df = (
        tasks.map_batches(df, _count_words, "lang string, word string, uses long")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    schema = "lang string, order int, feature long, uses long"
    counts_df = frames.materialize_and_clean_shuffle(
        tasks.map_partitions(
            word_counts_df, partial(_count_features, longest_gram), schema
        )
        .groupBy("lang", "order", "feature")
        .agg(F.sum("uses").alias("uses"))
    )
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().collect()
    )
    gains_df = frames.materialize_and_clean_shuffle(
        _compute_gains(counts_df, languages)
    )
    is_word = F.col("order") == _WORD_ORDER
    word_lookup, ngram_lookup = (
        Lookup.of(gains_df.where(cond).drop("order"), ["feature"])
        for cond in (is_word, ~is_word)
    )
    common_words = _select_common_words(gains_df, len(languages), broadcast_gains)
    return LanguageModel(
        languages, longest_gram, word_lookup, ngram_lookup, common_words
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score` over the model's languages.

    Only `text` is read, in full. Null texts and texts with no letters get `und` with score 0, as
    do all texts if the model has no languages. Ties are broken by language name, and duplicate
    rows are preserved. The new columns overwrite existing columns with the same names.
    """
    common_bc = docs.sparkSession.sparkContext.broadcast(model.common)
    df = frames.alias_passthrough_columns(docs, "text")
    schema = "scores array<long>, undecided boolean"
    df = tasks.with_arrow_column(
        df, "first", schema, partial(_score_common, common_bc), "text"
    )
    df = df.select("*", "first.*").drop("first")
    undecided_df = df.where("undecided").withColumn(
        "key", F.monotonically_increasing_id()
    )
    rescored_df = _add_rare_word_scores(materialize(undecided_df), model, common_bc)
    scored_df = df.where(~F.col("undecided")).union(rescored_df.select(df.columns))

    scores = F.col("scores")
    max_score = F.array_max("scores")
    predicted_lang = F.get(
        _language_array(model.languages),
        F.array_position(scores, max_score).cast("int") - 1,
    )
    exp_scores = F.transform(
        scores, lambda score: F.exp((score - max_score) / _UNITS_PER_NAT)
    )
    softmax_denominator = F.aggregate(exp_scores, F.lit(0.0), lambda acc, x: acc + x)
    return frames.restore_passthrough_columns(
        scored_df,
        docs,
        lang_pred=F.coalesce(predicted_lang, F.lit(UNDETERMINED)),
        score=F.coalesce(F.try_divide(F.lit(1), softmax_denominator), F.lit(0.0)),
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word occurrence's dictionary code, and per-text offsets."""
    tokens = Words.of(texts)
    encoded_tokens = tokens.strings().dictionary_encode()
    letters = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+", " "
    )
    token_words = Words.of(letters)
    encoded_words = token_words.strings().dictionary_encode()
    codes = arrays.to_list_array(encoded_words.indices, token_words.bounds).take(
        encoded_tokens.indices
    )
    return (
        encoded_words.dictionary,
        codes.values.to_numpy(),
        codes.offsets.to_numpy()[tokens.bounds],
    )


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash whole words or their space-padded n-grams, returning the word indices and hashes."""
    if order == _WORD_ORDER:
        return np.arange(len(words)), Words.of(words).hashes().view(np.int64)
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    code_points = np.frombuffer(
        arrays.to_utf8_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    hashes = arrays.window_hashes(arrays.mix64(code_points.astype(np.uint64)), order)
    within_word = arrays.remaining_lengths(offsets) >= order
    return arrays.segment_ids(offsets)[within_word], hashes[within_word].view(np.int64)


def _count_words(batch: pa.RecordBatch) -> tasks.Columns:
    vocabulary, codes, offsets = _tokenize_words(batch["text"])
    languages = batch["lang"].dictionary_encode()
    lang_ids = np.repeat(
        languages.indices.to_numpy().astype(np.int64), np.diff(offsets)
    )
    packed_keys, counts = np.unique(lang_ids << 32 | codes, return_counts=True)
    return {
        "lang": languages.dictionary.take(packed_keys >> 32),
        "word": vocabulary.take(packed_keys & 0xFFFFFFFF),
        "uses": counts,
    }


def _count_features(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch in batches:
        for order in range(longest_gram + 1):
            word_ids, hashes = _hash_features(batch["word"], order)
            counts = pa.table(batch.select(["lang", "uses"]).take(word_ids))
            counts = counts.append_column("feature", [hashes])
            by_feature = counts.group_by(["lang", "feature"], use_threads=False)
            totals = by_feature.aggregate([("uses", "sum")])
            yield {
                "lang": totals["lang"].combine_chunks(),
                "order": np.full(len(totals), order),
                "feature": totals["feature"].combine_chunks(),
                "uses": totals["uses_sum"].combine_chunks(),
            }


def _language_array(languages: list[str]) -> Column:
    return F.lit(languages).cast("array<string>")


def _compute_gains(counts_df: DataFrame, languages: list[str]) -> DataFrame:
    """Compute `gains` per `order` and `feature`, with an entry for each language it occurs in."""
    count, total = F.col("uses"), F.col("total")
    totals_df = (
        counts_df.groupBy("lang", "order")
        .agg(F.sum(count).alias("total"), F.min(count).alias("least"))
        .withColumn(
            "rarest", F.min(F.col("least") / total).over(Window.partitionBy("order"))
        )
        .withColumn(
            "language",
            F.array_position(_language_array(languages), F.col("lang")).cast("int") - 1,
        )
    )
    gain = F.log(count / total * _UNSEEN_FACTOR / F.col("rarest")) * _UNITS_PER_NAT
    return (
        lookup(counts_df, totals_df, ["lang", "order"])
        .groupBy("order", "feature")
        .agg(
            F.collect_list(F.struct("language", gain.cast("int").alias("gain"))).alias(
                "gains"
            )
        )
    )


def _select_common_words(
    gains_df: DataFrame, n_languages: int, max_gains: int
) -> CommonWords:
    """Select the highest-gain words, using a histogram of a few thousand bins to find the cutoff."""
    is_word = F.col("order") == _WORD_ORDER
    level = F.floor(F.array_max("gains.gain") / _UNITS_PER_LEVEL)
    histogram = gains_df.groupBy(level, is_word).agg(F.sum(F.size("gains"))).collect()
    cumulative_count = 0
    max_excluded_level = {True: -1, False: -1}
    for bin_level, is_word_bin, n_gains in sorted(histogram, reverse=True):
        cumulative_count += n_gains * is_word_bin
        if cumulative_count > max_gains or not is_word_bin:
            max_excluded_level[is_word_bin] = max(
                max_excluded_level[is_word_bin], bin_level
            )
    common_words = gains_df.where(
        is_word & (level > max_excluded_level[True])
    ).toArrow()
    return CommonWords(
        common_words["feature"].to_numpy(),
        common_words["gains"].combine_chunks(),
        n_languages,
        (max(max_excluded_level.values()) + 1) * _UNITS_PER_LEVEL,
    )


def _score_common(shared: Broadcast, texts: pa.Array) -> pa.Array:
    """Compute `scores` from common words and flag texts whose result rare words could change."""
    common_words: CommonWords = shared.value
    scores, n_rare_words = common_words.scores(texts)
    has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    cutoff = (
        scores.max(axis=1, initial=0)
        - n_rare_words * common_words.largest_other_gain
        - _DECISIVE_MARGIN
    )
    is_ambiguous = (scores >= cutoff[:, None]).sum(axis=1) > 1
    offsets = pa.array(np.arange(len(texts) + 1) * common_words.n_languages, pa.int32())
    columns = {
        "scores": pa.ListArray.from_arrays(
            offsets, scores.ravel(), mask=pa.array(~has_letters)
        ),
        "undecided": has_letters & is_ambiguous & (n_rare_words > 0),
    }
    return pa.record_batch(columns).to_struct_array()


def _add_rare_word_scores(
    df: DataFrame, model: LanguageModel, common_bc: Broadcast
) -> DataFrame:
    """Add non-broadcast words' gains to `scores`. `df` must be materialized and have a `key`."""
    extract_words = partial(_extract_rare_words, common_bc)
    schema = "key long, word string, feature long, uses long"
    word_counts_df = materialize(
        tasks.map_batches(df.select("key", "text"), extract_words, schema)
    )
    word_gains_df = _compute_word_gains(
        word_counts_df.select("word", "feature").distinct(), model
    )
    doc_gains_df = (
        lookup(word_counts_df.drop("word"), word_gains_df, ["feature"])
        .groupBy("key", "language")
        .agg(F.sum(F.col("uses") * F.col("gain")).alias("gain"))
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("language", "gain"))).alias(
                "rare"
            )
        )
    )

    def add_rare_gain(score: Column, lang_id: Column) -> Column:
        return score + F.coalesce(F.try_element_at("rare", lang_id), F.lit(0))

    joined_df = frames.attach(
        df, frames.materialize_and_clean_shuffle(doc_gains_df), "left"
    )
    return joined_df.withColumn("scores", F.transform("scores", add_rare_gain))


def _compute_word_gains(words_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the `gain`, if any, per word `feature` and `language`, with n-gram backoff."""
    joined_df = frames.materialize_and_clean_shuffle(
        model.words.join(words_df, "left", ways=F.lit(1))
    )
    unmatched_df = joined_df.where(F.col("gains").isNull()).select("word", "feature")
    extract_ngrams = partial(_extract_ngrams, model.longest_gram)
    ngrams_df = materialize(
        tasks.map_partitions(
            unmatched_df, extract_ngrams, "owner long, order int, feature long"
        )
    )
    matched_ngrams_df = frames.materialize_and_clean_shuffle(
        model.grams.join(ngrams_df).drop("feature")
    )
    max_order_df = (
        matched_ngrams_df.groupBy("owner", "order")
        .count()
        .groupBy("owner")
        .agg(F.max("order").alias("order"), F.max_by("count", "order").alias("n_grams"))
    )
    backoff_df = (
        matched_ngrams_df.select("owner", "order", F.inline("gains"))
        .groupBy("owner", "order", "language")
        .agg(F.sum("gain").alias("total"))
        .join(max_order_df.hint("merge"), ["owner", "order"])
        .select("owner", "language", F.expr("total div n_grams"))
    )
    return joined_df.select("feature", F.inline("gains")).union(backoff_df)


def _extract_rare_words(shared: Broadcast, batch: pa.RecordBatch) -> tasks.Columns:
    vocabulary, codes, offsets = _tokenize_words(batch["text"])
    is_rare = (shared.value.places(vocabulary) < 0)[codes]
    packed_keys, counts = np.unique(
        (arrays.segment_ids(offsets) << 32 | codes)[is_rare], return_counts=True
    )
    words = vocabulary.take(packed_keys & 0xFFFFFFFF)
    return {
        "key": batch["key"].take(packed_keys >> 32),
        "word": words,
        "feature": _hash_features(words, _WORD_ORDER)[1],
        "uses": counts,
    }


def _extract_ngrams(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch in batches:
        for order in range(1, longest_gram + 1):
            word_ids, hashes = _hash_features(batch["word"], order)
            word_hashes = batch["feature"].take(word_ids)
            yield {
                "owner": word_hashes,
                "order": np.full(len(word_ids), order),
                "feature": hashes,
            }
