"""Text quality filtering based on a ledger of per-document metrics and failed-rule bitmasks.

Only `build_ledger` reads the text; policies read the bitmask. Persist the ledger to apply, compare
or ablate policies later without recomputing the metrics.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import IntFlag
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.llm import arrays, frames, tasks
from centavo.llm.words import Words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_shouted_words",
    "top_word_count",
    "n_lines",
    "line_chars",
    "dup_line_chars",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_SYMBOL_CHARS = b"#*$%&|<>"
_REPEAT_WINDOW_WORDS = 8


class Rule(IntFlag):
    """A reason to reject a text. These bits are persisted in ledgers, so do not renumber them."""

    TOO_SHORT = 1 << 0
    REPEATED_PHRASES = 1 << 1
    SYMBOLS = 1 << 2
    WORD_LENGTH = 1 << 3
    FEW_LETTERS = 1 << 4
    DUPLICATE_LINES = 1 << 5
    BULLETS = 1 << 6
    ELLIPSES = 1 << 7
    DUPLICATE_LINE_TEXT = 1 << 8
    SHOUTING = 1 << 9
    ONE_WORD_DOMINATES = 1 << 10


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules to enforce."""

    version: str
    rules: Rule


MINIMAL = Policy("1", Rule.TOO_SHORT | Rule.REPEATED_PHRASES)
CLASSIC = Policy(
    "2", ~(Rule.DUPLICATE_LINE_TEXT | Rule.SHOUTING | Rule.ONE_WORD_DOMINATES)
)
# Weights duplicate lines by length, so a short text that repeats its heading is not rejected.
CURRENT = Policy("3", ~Rule.DUPLICATE_LINES)


def policy_version(version: str) -> Policy:
    """Look up the policy for a stored `policy_version` value."""
    for policy in (MINIMAL, CLASSIC, CURRENT):
        if policy.version == version:
            return policy
    raise ValueError(f"there is no policy of version {version}")


def build_ledger(docs: DataFrame) -> DataFrame:
    """Add `METRIC_COLUMNS` computed over the full `text`, and `failed_rules`, a `Rule` bitmask.

    Words are split on ASCII whitespace, and blank lines are ignored. Null or empty text scores 0
    on every metric and fails `TOO_SHORT`. Rows are evaluated independently, so null ids and
    duplicate rows are allowed. Existing columns with the same names are overwritten.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics_df = tasks.with_arrow_column(
        frames.alias_passthrough_columns(docs, "text"),
        "measured",
        schema,
        _compute_metrics,
        "text",
    )
    metrics = {name: F.col("measured")[name] for name in METRIC_COLUMNS}
    bits = (
        F.when(condition, rule.value).otherwise(0)
        for rule, condition in _build_failure_conditions(metrics).items()
    )
    failed_rules = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).cast("long")
    return frames.restore_passthrough_columns(
        metrics_df, docs, **metrics, failed_rules=failed_rules
    )


def passes_policy(policy: Policy) -> Column:
    """Return a predicate that is true for ledger rows passing all of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(policy.rules.value) == 0


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Add a `kept` flag to the ledger, along with the `policy_version` that produced it."""
    return ledger.withColumns(
        {"kept": passes_policy(policy), "policy_version": F.lit(policy.version)}
    )


def drop_rejected(docs: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    ledger = build_ledger(frames.alias_passthrough_columns(docs, "text"))
    return frames.restore_passthrough_columns(
        ledger.filter(passes_policy(policy)), docs
    )


def ablations(ledger: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Report each rule's failure count and the documents and words kept if it is toggled."""

    def sum_where(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    def build_rule_stats(rule: Rule) -> Column:
        passes_if_toggled = passes_policy(Policy(policy.version, policy.rules ^ rule))
        return F.struct(
            F.lit(rule.name.lower()).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            sum_where("documents", ~passes_policy(Policy(policy.version, rule))).alias(
                "n_failed"
            ),
            sum_where("documents", passes_policy(policy)).alias("n_kept"),
            sum_where("documents", passes_if_toggled).alias("n_kept_if_toggled"),
            sum_where("words", passes_if_toggled).alias("words_kept_if_toggled"),
        )

    counts_by_mask = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    return counts_by_mask.agg(
        F.array(*map(build_rule_stats, Rule)).alias("rules")
    ).select(F.inline("rules"))


def _build_failure_conditions(metrics: dict[str, Column]) -> dict[Rule, Column]:
    def is_ratio_above(numerator: str, percent: int, denominator: str) -> Column:
        return 100 * metrics[numerator] > percent * metrics[denominator]

    def is_ratio_below(numerator: str, percent: int, denominator: str) -> Column:
        return 100 * metrics[numerator] < percent * metrics[denominator]

    return {
        Rule.TOO_SHORT: metrics["n_words"] < 20,
        Rule.REPEATED_PHRASES: is_ratio_above("n_repeat_words", 30, "n_words"),
        Rule.SYMBOLS: is_ratio_above("n_symbols", 10, "n_words"),
        Rule.WORD_LENGTH: is_ratio_below("word_chars", 300, "n_words")
        | is_ratio_above("word_chars", 1000, "n_words"),
        Rule.FEW_LETTERS: is_ratio_below("n_letter_words", 80, "n_words"),
        Rule.DUPLICATE_LINES: is_ratio_above("n_dup_lines", 30, "n_lines"),
        Rule.BULLETS: is_ratio_above("n_bullet_lines", 90, "n_lines"),
        Rule.ELLIPSES: is_ratio_above("n_ellipsis_lines", 30, "n_lines"),
        Rule.DUPLICATE_LINE_TEXT: is_ratio_above("dup_line_chars", 30, "line_chars"),
        Rule.SHOUTING: is_ratio_above("n_shouted_words", 50, "n_words"),
        Rule.ONE_WORD_DOMINATES: is_ratio_above("top_word_count", 30, "n_words"),
    }


def _compute_metrics(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    metrics = _compute_word_metrics(Words.of(texts)) | _compute_line_metrics(texts)
    return pa.StructArray.from_arrays(
        [metrics[name] for name in METRIC_COLUMNS], METRIC_COLUMNS
    )


def _compute_word_metrics(words: Words) -> dict[str, np.ndarray]:
    encoded_words = words.strings().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    row_ids = arrays.segment_ids(words.bounds)

    def sum_per_text(metric_fn: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        return arrays.segment_sums(
            np.asarray(metric_fn(encoded_words.dictionary))[word_ids], words.bounds
        )

    row_word_keys, word_counts = np.unique(row_ids << 32 | word_ids, return_counts=True)
    top_word_count = np.zeros(len(words.bounds) - 1, np.int64)
    np.maximum.at(top_word_count, row_word_keys >> 32, word_counts)
    is_symbol = np.logical_or.reduce([words.data == symbol for symbol in _SYMBOL_CHARS])
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(pc.utf8_length),
        "n_symbols": arrays.counts(is_symbol, words.text_bounds),
        "n_repeat_words": arrays.counts(
            _in_repeated_window(word_ids, words.bounds), words.bounds
        ),
        "n_letter_words": sum_per_text(
            lambda word: pc.match_substring_regex(word, r"\pL")
        ),
        "n_shouted_words": sum_per_text(pc.utf8_is_upper),
        "top_word_count": top_word_count,
    }


def _in_repeated_window(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any window that occurs more than once in the same text."""
    hashes = arrays.mix64(word_ids.astype(np.uint64))
    window_starts = np.concatenate(
        arrays.find_repeated_windows(hashes, offsets, _REPEAT_WINDOW_WORDS)
    )
    return arrays.ranges_to_mask(
        window_starts, window_starts + _REPEAT_WINDOW_WORDS, len(word_ids)
    )


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = arrays.list_offsets(line_lists)
    trimmed = pc.ascii_trim_whitespace(lines)
    is_nonblank = pc.binary_length(trimmed).to_numpy() > 0
    line_lengths = pc.utf8_length(lines).to_numpy() * is_nonblank

    row_line_keys = (
        arrays.segment_ids(offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = is_nonblank.copy()
    is_duplicate[np.unique(row_line_keys, return_index=True)[1]] = False
    is_bullet = pc.match_substring_regex(trimmed, r"^[-*•‣◦]\s")
    ends_with_ellipsis = pc.or_(
        pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
    )
    return {
        "n_lines": arrays.counts(is_nonblank, offsets),
        "n_dup_lines": arrays.counts(is_duplicate, offsets),
        "line_chars": arrays.segment_sums(line_lengths, offsets),
        "dup_line_chars": arrays.segment_sums(line_lengths * is_duplicate, offsets),
        "n_bullet_lines": arrays.counts(np.asarray(is_bullet), offsets),
        "n_ellipsis_lines": arrays.counts(np.asarray(ends_with_ellipsis), offsets),
    }
