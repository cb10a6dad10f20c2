"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from centavo.llm import jaccard_join, tiles
from centavo.llm.jaccard_join import drop_near_copies, similarity_classes
from centavo.llm.loners import find_isolated_docs
from centavo.llm.minhash import SimilarityConfig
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


def get_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    degrees = dict.fromkeys(shingles, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in itertools.combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            degrees[left] += 1
            degrees[right] += 1
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, min(clusters[n]), len(clusters[n]), degrees[n], n == min(clusters[n]))
        for n in shingles
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    base = generate_text("base", 120)
    long_text = generate_text("long", 30_000)
    chain_words = generate_text("ribbon", 600).split()
    threshold_words = generate_text("edge", 104).split()
    passage = generate_text("passage", 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "one two",
            "One  TWO",
            "two one",
            long_text,
            replace_random_words(long_text, 0, 300),
            replace_random_words(long_text, 1, 1500),
        ),
        *(replace_random_words(base, n, n % 5) for n in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 500, 10)),
        *(" ".join(threshold_words[:length]) for length in (104, 84, 67)),
        *(f"{passage} {generate_text(n, 30)}" for n in range(60)),
        *(generate_text(n, 50) for n in range(100, 140)),
    ]
    return [(index * 7919 % 1009, text) for index, text in enumerate(texts)]


@pytest.fixture
def small_tiles(as_at_scale, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SIGNATURES_PER_BLOCK", 30)
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 16)


@pytest.fixture
def dealt(monkeypatch) -> list:
    """Capture the rows assigned to tiles: first for pruning, then for verification."""
    original_deal, captured_dfs = tiles.deal, []

    def spy_deal(*args):
        captured_dfs.append(original_deal(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(tiles, "deal", spy_deal)
    return captured_dfs


def test_clusters_and_degrees_match_brute_force(spark, corpus):
    assert_same_rows(
        collect_rows(similarity_classes(documents(spark, corpus))),
        brute_force_clusters(corpus),
    )


@pytest.mark.usefixtures("small_tiles")
def test_tiling_large_buckets_matches_brute_force(spark, corpus):
    assert_same_rows(
        collect_rows(similarity_classes(documents(spark, corpus))),
        brute_force_clusters(corpus),
    )


@pytest.mark.usefixtures("small_tiles")
def test_keeps_smallest_id_per_cluster(spark, corpus):
    expected = [
        (doc_id,) for doc_id, *_, is_kept in brute_force_clusters(corpus) if is_kept
    ]
    assert_same_rows(
        collect_rows(drop_near_copies(documents(spark, corpus)).select("doc_id")),
        expected,
    )


@pytest.mark.usefixtures("small_tiles")
def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, dealt):
    base = generate_text("base", 300)
    result = similarity_classes(
        documents(spark, [(n, replace_random_words(base, n, 1)) for n in range(2000)])
    )
    assert_same_rows(
        collect_rows(result), [(n, 0, 2000, 1999, n == 0) for n in range(2000)]
    )
    assert dealt[0].count() < 2000 * 5 and dealt[1].isEmpty()


def test_texts_that_share_only_boilerplate_are_not_compared(spark, dealt, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SIGNATURES_PER_BLOCK", 16)
    boilerplate = generate_text("notice", 100)
    texts = [f"{boilerplate} {generate_text(n, 40)}" for n in range(600)]
    texts += [
        *(replace_random_words(text, 0, 1) for text in texts[:5]),
        boilerplate,
        f"{boilerplate} {generate_text('few', 24)}",
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        collect_rows(similarity_classes(documents(spark, rows))),
        brute_force_clusters(rows),
    )
    # Apart from the 12 texts with a near duplicate, only texts that share a small bucket are still compared.
    assert dealt[0].select("key").distinct().count() < len(rows) / 10


def test_text_exactly_at_threshold_is_not_isolated(spark):
    shared = generate_text("shared", 84)
    texts = [
        shared,
        f"{shared} {generate_text(1, 20)}",
        f"{shared} {generate_text(2, 21)}",
        None,
    ]
    docs = documents(spark, enumerate(texts)).toDF("key", "text")
    assert sorted(
        collect_rows(find_isolated_docs(docs.repartition(2), SimilarityConfig()))
    ) == [(2,), (3,)]


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config, n_pairs = SimilarityConfig(), 1000

    def count_retained_pairs(prefix_length: int) -> int:
        full_texts = [generate_text(n, 104) for n in range(n_pairs)]
        prefixes = [" ".join(text.split()[:prefix_length]) for text in full_texts]
        signatures = config.signatures(
            *config.shingles(pa.array(full_texts + prefixes))
        )
        indices = np.arange(n_pairs)
        return len(config.prune(signatures, indices, indices + n_pairs)[0])

    assert count_retained_pairs(prefix_length=84) == n_pairs
    assert count_retained_pairs(prefix_length=44) == 0


def test_posterior_assumes_uniform_prior():
    config = SimilarityConfig(threshold=0.8)
    assert config.posterior(0, 0) == pytest.approx(0.2)
    assert config.posterior(1, 1) == pytest.approx(1 - 0.8**2)
    assert config.posterior(0, 3) == pytest.approx(0.2**4)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (3, replace_random_words(text_a, 0, 1)),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (4, "other"),
        (5, None),
    ]
    deduplicated = drop_near_copies(
        with_conflicting_columns(documents(spark, [*rows, (6, " ")]))
    )
    assert_conflicting_columns_preserved(deduplicated)
    expected = [(None, text_a), (4, text_b), (4, "other"), (5, None)]
    assert_same_rows(collect_rows(deduplicated.select("doc_id", "text")), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(similarity_classes(documents(spark, []))) == []
