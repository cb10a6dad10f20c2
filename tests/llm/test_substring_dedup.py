"""Tests for substring deduplication against a brute-force sliding-window implementation."""

import pytest

from centavo.llm.substring_dedup import remove_repeats
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows: list[tuple], width: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        result[doc_id] = len(words), len(removed), remaining_words
    return result


def assert_matches_brute_force(
    spark, texts: list, width: int = 20, anchor_words: int = 8
) -> None:
    rows = list(enumerate(texts, -3))[::-1]
    result = collect_rows(remove_repeats(documents(spark, rows), width, anchor_words))
    actual = {
        doc_id: (n_words, n_removed, split_words(text))
        for doc_id, text, n_words, n_removed, _ in result
    }
    assert actual == brute_force_dedup(rows, width)


@pytest.mark.usefixtures("as_at_scale")
def test_removes_injected_duplicate_passages(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 60_000)
    passage_words = passage.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(passage_words[start : start + 19]) for start in range(41)),
        *(
            f"{generate_text(n, n % 7)} {passage} {generate_text(-n, n % 5)}"
            for n in range(1, 200)
        ),
        " ".join(passage_words[5:25]),
        long_text,
        replace_random_words(long_text, 1, 900),
        "la " * 3000,
        "tick tock\n" * 30,
        f"{generate_text('twice', 25)} between {generate_text('twice', 25)}",
    ]
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize(("width", "anchor_words"), [(12, 3), (5, 5)])
def test_removes_dense_duplicates_in_random_text(spark, width, anchor_words):
    vocab_size = 2 if width > 5 else 6
    assert_matches_brute_force(
        spark,
        [generate_text(n, n * 7 % 90, vocab_size) for n in range(80)],
        width,
        anchor_words,
    )


def test_preserves_remaining_whitespace_and_reports_maximal_spans(spark):
    rows = [
        (1, "a b c d e"),
        (2, " x\n\na b\tc d e  y\nb c d \n"),
        (3, "A b c"),
        (4, None),
    ]
    result = sorted(
        collect_rows(
            remove_repeats(documents(spark, rows), min_words=3, anchor_words=2)
        )
    )
    spans = [{"start": 1, "end": 6}, {"start": 7, "end": 10}]
    assert result == [
        (1, "a b c d e", 5, 0, []),
        (2, " x\n\ny", 10, 8, spans),
        (3, "A b c", 3, 0, []),
        (4, None, 0, 0, []),
    ]


def test_null_ids_sort_first_and_duplicate_rows_keep_text_once(spark):
    text_a = generate_text(1, 20)
    text_b = generate_text(2, 30)
    docs = documents(
        spark, [(5, text_a), (None, text_a), (7, text_b), (7, text_b), (7, "other")]
    )
    result = remove_repeats(with_conflicting_columns(docs, "n_words"))
    assert_conflicting_columns_preserved(result)
    expected = [(5, 20, 20), (None, 20, 0), (7, 30, 0), (7, 30, 30), (7, 1, 0)]
    assert_same_rows(
        collect_rows(result.select("doc_id", "n_words", "n_removed")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeats(documents(spark, []))) == []
