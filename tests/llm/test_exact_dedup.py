"""Tests for exact deduplication and the quotient filters it uses."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from centavo.llm.exact_dedup import drop_copies, find_exact_duplicates
from centavo.llm.quotient_filter import QuotientFilter
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

FINGERPRINTS = st.integers(0, 2**64 - 1) | st.sampled_from([0, 1, 2**63, 2**64 - 1])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(FINGERPRINTS, min_size=1), min_size=1))
def test_filters_of_any_size_merge_losslessly(parts):
    merged = QuotientFilter.merge(
        QuotientFilter.of(np.array(part, np.uint64)) for part in parts
    )
    all_fingerprints = [fingerprint for part in parts for fingerprint in part]
    assert list(zip(*merged.items())) == sorted(Counter(all_fingerprints).items())
    assert merged == QuotientFilter.of(np.array(all_fingerprints, np.uint64))


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    normalised = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    result = []
    for doc_id, text in normalised:
        matching_ids = [
            other_id for other_id, other_text in normalised if other_text == text
        ]
        digest = hashlib.sha256(text).hexdigest()
        result.append(
            (
                doc_id,
                max(matching_ids),
                len(matching_ids),
                doc_id == max(matching_ids),
                digest,
            )
        )
    return result


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("fingerprint_bits", [64, 3], ids=["whole", "colliding"])
def test_exact_duplicates_match_brute_force(spark, fingerprint_bits):
    long_text = generate_text("long", 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "a b",
        "A B",
        "a  b",
        long_text,
        long_text.upper(),
        long_text + "!",
    ]
    rows = list(
        enumerate(
            [*texts, *["hot"] * 150, *(generate_text(n % 90, 5) for n in range(150))],
            -5,
        )
    )
    result = find_exact_duplicates(documents(spark, rows), fingerprint_bits)
    assert_same_rows(collect_rows(result), brute_force_dedup(rows))


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (2, None),
        (0, ""),
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        collect_rows(find_exact_duplicates(docs).drop("text_sha256")),
        [
            *[(1, 1, 2, True), (1, 1, 2, False), (1, 1, 2, True), (None, 1, 2, False)],
            *[
                (None, None, 2, True),
                (None, None, 2, False),
                (2, 2, 2, True),
                (0, 2, 2, False),
            ],
        ],
    )
    deduplicated = drop_copies(with_conflicting_columns(docs))
    assert_conflicting_columns_preserved(deduplicated)
    expected = [(1, "a"), (1, "b"), (None, "c"), (2, None)]
    assert_same_rows(collect_rows(deduplicated.select("doc_id", "text")), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_exact_duplicates(documents(spark, []))) == []
