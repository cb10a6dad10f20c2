"""Tests for quality metrics, policies and ablations. The low-quality texts are synthetic."""

import random
from collections import Counter

import pytest

from centavo.llm import quality
from centavo.llm.quality import Rule
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

WORDS = generate_text("clean", 100).split()
EXPECTED_FAILURES = {
    " ".join(WORDS[:20]): Rule(0),
    " ".join(WORDS[:19]): Rule.TOO_SHORT,
    " ".join(WORDS[:85] + WORDS[:15]): Rule(0),
    " ".join(WORDS[:84] + WORDS[:15]): Rule.REPEATED_PHRASES,
    "# ".join(WORDS): Rule.SYMBOLS,
    "lengthy ".join(WORDS): Rule.WORD_LENGTH,
    " ".join([*WORDS, *map(str, range(1000, 1030))]): Rule.FEW_LETTERS,
    "Title\n" + " ".join(WORDS) + "\nTitle": Rule.DUPLICATE_LINES,
    "\n".join(f"• {generate_text(n, 9)}" for n in range(5)): Rule.BULLETS,
    "...\n".join(WORDS): Rule.ELLIPSES,
    "\n".join(
        f"{generate_text(0, 7)}\na{n}\nb{n}\nc{n}" for n in range(5)
    ): Rule.DUPLICATE_LINE_TEXT,
    " ".join(WORDS).upper(): Rule.SHOUTING,
    " spam ".join(WORDS): Rule.ONE_WORD_DOMINATES,
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Persist a ledger without the text column, which downstream steps must not depend on."""
    path = str(tmp_path_factory.mktemp("ledger") / "rows")
    quality.build_ledger(documents(spark, enumerate(EXPECTED_FAILURES))).drop(
        "text"
    ).write.parquet(path)
    return spark.read.parquet(path).orderBy("doc_id")


def by_brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.mark.usefixtures("as_at_scale")
def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), ["a ", "a ", "é ", "a\n", "<#> ", "\n", " \r\n"]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text("long", 100_000, 5)]
    texts += ["".join(rng.choices(fragments, k=length)) for length in range(300)]
    metrics_df = quality.build_ledger(
        documents(spark, [(None, text) for text in texts])
    )
    assert collect_rows(metrics_df.select(*quality.METRIC_COLUMNS[:5])) == list(
        map(by_brute_force, texts)
    )


def test_each_rule_sets_its_own_bit(ledger):
    masks = [Rule(mask) for (mask,) in collect_rows(ledger.select("failed_rules"))]
    assert masks == list(EXPECTED_FAILURES.values())


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        (quality.MINIMAL, [0, 2, *range(4, 13)]),
        (quality.CLASSIC, [0, 2, 10, 11, 12]),
        (quality.CURRENT, [0, 2, 7]),
    ],
)
def test_policy_applies_to_persisted_ledger(ledger, policy, kept):
    accepted_df = (
        quality.apply_policy(ledger, policy)
        .filter("kept")
        .select("doc_id", "policy_version")
    )
    assert collect_rows(accepted_df) == [(n, policy.version) for n in kept]


def test_ablations_report_impact_of_each_rule(ledger):
    stats_by_rule = {
        rule: stats for rule, *stats in collect_rows(quality.ablations(ledger))
    }
    assert len(stats_by_rule) == len(Rule)
    assert stats_by_rule["too_short"] == [True, 1, 3, 4, 20 + 100 + 102 + 19]
    assert stats_by_rule["duplicate_lines"] == [False, 1, 3, 2, 20 + 100]


def test_drop_rejected_filters_rows_and_preserves_conflicting_columns(spark):
    clean_row = 1, " ".join(WORDS)
    docs = with_conflicting_columns(
        documents(spark, [clean_row, clean_row, (2, None), (3, "")]), "failed_rules"
    )
    accepted_df = quality.drop_rejected(docs)
    assert_conflicting_columns_preserved(accepted_df)
    assert (
        collect_rows(accepted_df.select("doc_id", "text", "failed_rules"))
        == [(*clean_row, "failed_rules")] * 2
    )


def test_empty_input_returns_no_rows_and_zero_counts(spark):
    empty_df = quality.build_ledger(documents(spark, []))
    assert collect_rows(empty_df) == []
    assert {row[2:] for row in collect_rows(quality.ablations(empty_df))} == {
        (0, 0, 0, 0)
    }
