"""Tests for sequence packing: lossless round trips, full context windows and grouping of related documents."""

import math
import random
import tracemalloc
import weakref
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from centavo.distributed.materialize import materialize
from centavo.llm import bm25, packing, tasks
from centavo.llm.plans import PACKING_TOKENIZER
from centavo.llm.tables import tokenizer_file
from centavo.llm.tokens import Encoder, encoder_for, release_encoder
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 1


def pack(docs, tokenizer: str = PACKING_TOKENIZER, **options):
    return packing.pack_documents(
        docs, tokenizer_file(tokenizer), EOS_TOKEN_ID, **options
    )


def joined(chunks: list, key_column: str, offset_column: str) -> dict[int, list[int]]:
    """Concatenate token ids per document or sequence, asserting that its chunks are contiguous."""
    ids = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_column]):
        assert chunk[offset_column] == len(ids[chunk[key_column]]) and chunk.length > 0
        ids[chunk[key_column]] += np.frombuffer(
            chunk.ids, packing.TOKEN, chunk.length
        ).tolist()
    return ids


def brute_force_bm25_scores(texts: list[str]) -> np.ndarray:
    """Return a matrix whose entry (i, j) is the BM25 score of text j queried with all terms of text i."""
    term_freqs = [Counter(text.split()) for text in texts]
    mean_length = sum(doc_tf.total() for doc_tf in term_freqs) / len(term_freqs)
    doc_freqs = Counter(term for doc_tf in term_freqs for term in doc_tf)

    def score_term(term: str, doc_tf: Counter) -> float:
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * doc_tf.total() / mean_length)
        return idf * doc_tf[term] * 2.2 / (doc_tf[term] + length_norm)

    return np.array(
        [
            [
                sum(score_term(term, doc_tf) for term in query_tf & doc_tf)
                for doc_tf in term_freqs
            ]
            for query_tf in term_freqs
        ]
    )


def compute_scores(texts: list[str], seed: int) -> np.ndarray:
    doc_ids = np.arange(len(texts))
    seeds = np.array([seed])
    unweighted = bm25.Shard.of(pa.array(texts), doc_ids, doc_ids)
    shard = unweighted.weighted(
        unweighted.n_postings, len(texts), int(unweighted.weights.sum())
    )
    [[scores]] = shard.scores(
        bm25.Query.of(seeds, shard.describe(seeds)["terms"]), doc_ids >= 0
    )
    return scores


def build_bm25_index(spark, texts: list[str], n_shards: int) -> bm25.Index:
    """Build a sharded index in which the text at position i has id i and size i + 1."""
    shards = np.array_split(np.arange(len(texts)), n_shards)

    def count_shard_terms(batch: pa.RecordBatch) -> tasks.Columns:
        [shard_id] = batch["id"].to_pylist()
        doc_ids = shards[shard_id]
        return {
            "shard": [shard_id],
            **bm25.count_terms(pa.array(texts).take(doc_ids), doc_ids, doc_ids + 1),
        }

    shard_ids = spark.range(0, n_shards, 1, n_shards)
    term_counts = tasks.map_batches(
        shard_ids, count_shard_terms, f"shard int, {bm25.COUNTED}"
    )
    return bm25.Index(materialize(term_counts), len(texts))


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("tokenizer", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once_and_fills_windows(
    spark, monkeypatch, tokenizer
):
    monkeypatch.setattr(packing, "LEAST_DOCUMENTS_PER_TASK", 100)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>x 12",
        generate_text("long", 30_000),
        *["same text"] * 100,
    ]
    texts += [generate_text(n, n % 60) for n in range(150)]
    docs = documents(spark, enumerate(texts))
    chunks = pack(docs, tokenizer, window=64, shard_bytes=20_000).collect()

    reference_tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer))
    expected = [
        [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        for text in texts
    ]
    assert joined(chunks, "doc_id", "start") == dict(enumerate(expected))
    assert all(chunk.doc_tokens == len(expected[chunk.doc_id]) for chunk in chunks)
    lengths = [len(ids) for ids in joined(chunks, "sequence_id", "offset").values()]
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= 3


def test_cached_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    path = Path(tokenizer_file(PACKING_TOKENIZER))
    fragments = [
        *"AaJjIz@`.,.,!'1  \n\u030c\u0307\u00a0ÉΣ",
        "'s",
        "'T",
        "<|endoftext|>",
        "The",
    ]
    texts = ["".join(rng.choices(fragments, k=length % 12)) for length in range(20_000)]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Encoder(path.read_text("utf-8")).encode(pa.array(texts))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_plain_words_bypass_tokenizer_preprocessing(monkeypatch):
    path = Path(tokenizer_file(PACKING_TOKENIZER))
    text = "Unheardof words, it's a café in 2048."
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    original_encode = Tokenizer.encode
    captured_words = []

    def spy_encode(tokenizer: Tokenizer, words: list[str], **options):
        captured_words.extend(words)
        return original_encode(tokenizer, words, **options)

    monkeypatch.setattr(Tokenizer, "encode", spy_encode)
    assert Encoder(path.read_text("utf-8")).encode(pa.array([text])).to_pylist() == [
        expected
    ]
    assert sorted(captured_words) == [",", "2048.", "café", "it's"]


@pytest.mark.parametrize(
    ("steps", "added"),
    [
        ({}, []),
        ({}, ["graph"]),
        ({"normalizer": normalizers.Replace("ph", "f")}, []),
        ({"normalizer": normalizers.BertNormalizer()}, []),
        ({"pre_tokenizer": pre_tokenizers.Whitespace()}, []),
        (
            {
                "pre_tokenizer": pre_tokenizers.Split(
                    Regex(r"\S{1,4}"), "removed", invert=True
                )
            },
            [],
        ),
    ],
)
def test_plain_word_ids_match_reference_for_any_preprocessing(steps, added):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    reference_tokenizer.add_tokens(added)
    for name, step in steps.items():
        setattr(reference_tokenizer, name, step)
    encoder = Encoder(reference_tokenizer.to_str())
    for text in ["photographs of elephants", "12 cafés", "Phrases, naïve graphs"]:
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_released_encoder_is_freed_immediately():
    encoder_ref = weakref.ref(
        encoder_for(Path(tokenizer_file(PACKING_TOKENIZER)).read_text("utf-8"))
    )
    assert encoder_ref() is not None
    release_encoder()
    assert encoder_ref() is None


def test_packing_is_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "LEAST_DOCUMENTS_PER_TASK", 50)
    docs = documents(spark, [(n, generate_text(n, 30, 200)) for n in range(200)])
    assert sorted(collect_rows(pack(docs))) == sorted(
        collect_rows(pack(docs.repartition(3)))
    )


def test_task_count_scales_with_corpus_beyond_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "LEAST_DOCUMENTS_PER_TASK", 5)
    monkeypatch.setattr(packing, "USUAL_DOCUMENTS_PER_TASK", 10)
    chunks = pack(documents(spark, [(n, "same text") for n in range(120)]))
    sizes = Counter(chunk.sequence_id for chunk in chunks.collect())
    assert len(sizes) == 12 and sizes.total() == 120 and max(sizes.values()) <= 11


def test_packs_documents_on_same_topic_together(spark):
    rng, n_topics = random.Random(0), 10

    def make_topic_text(topic: int) -> str:
        return " ".join(f"the s{topic}t{rng.randrange(40)}" for _ in range(15))

    docs = documents(spark, [(n, make_topic_text(n % n_topics)) for n in range(400)])
    topics_by_sequence = defaultdict(set)
    for chunk in pack(docs, window=256).collect():
        topics_by_sequence[chunk.sequence_id].add(chunk.doc_id % n_topics)
    assert sum(len(topics) == 1 for topics in topics_by_sequence.values()) > 0.9 * len(
        topics_by_sequence
    )


def test_scores_follow_the_bm25_formula(spark):
    texts = [generate_text(n, 3 * n, 30) for n in range(20)]
    uppercase_texts = [text.upper() + "." for text in texts]
    expected = brute_force_bm25_scores(texts)[4]
    assert list(compute_scores(uppercase_texts, 4)) == pytest.approx(list(expected))
    expected_ranking = sorted(
        set(range(20)) - {4}, key=lambda doc_id: -expected[doc_id]
    )
    [neighbours], _ = build_bm25_index(spark, uppercase_texts, 1).neighbours(
        np.array([4]), np.arange(20) != 4, 20
    )
    assert list(neighbours) == expected_ranking


@pytest.mark.usefixtures("as_at_scale")
def test_sharded_search_matches_brute_force(spark):
    texts = [generate_text(n, 1 + n % 70, 50 + 5 * n) for n in range(300)]
    unused = np.arange(300) % 3 > 0
    seeds = np.arange(300)[::-1]
    neighbours, sizes = build_bm25_index(spark, texts, 7).neighbours(seeds, unused, 10)
    scores = brute_force_bm25_scores(texts)[seeds]
    expected = -np.sort(-scores[:, unused])[:, :10]
    assert np.take_along_axis(scores, neighbours, 1) == pytest.approx(expected)
    assert unused[neighbours].all() and (sizes == neighbours + 1).all()


def test_seed_terms_are_not_collected_to_driver(spark):
    n_texts, n_words = 60, 5000
    index = build_bm25_index(
        spark, [generate_text(n, n_words) for n in range(n_texts)], 3
    )
    seeds = np.arange(n_texts)
    unused = np.ones(n_texts, bool)
    index.neighbours(
        seeds[:1], unused, 1
    )  # warm up so that module imports are not measured
    tracemalloc.start()
    try:
        neighbours, _ = index.neighbours(seeds, unused, 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(neighbours.ravel()) == list(seeds)
    assert peak_bytes < 4 * n_texts * n_words


@pytest.mark.usefixtures("as_at_scale")
def test_finds_neighbours_for_seeds_split_across_queries(spark, monkeypatch):
    monkeypatch.setattr(bm25, "_SEEDS_PER_QUERY", 25)
    monkeypatch.setattr(bm25, "_TERMS_PER_QUERY", 100)
    texts = [generate_text(n, n % 40, 300) for n in range(70)] + [
        generate_text("long", 1000, 300)
    ]
    unused = np.arange(71) % 4 > 0
    seeds = np.array([70, 5, *range(71)])
    index = build_bm25_index(spark, texts, 5)
    neighbours, sizes = index.neighbours(seeds, unused, 10)
    scores = brute_force_bm25_scores(texts)[seeds]
    expected = -np.sort(-scores[:, unused])[:, :10]
    assert np.take_along_axis(scores, neighbours, 1) == pytest.approx(expected)
    assert all(len(set(row)) == 10 for row in neighbours)
    assert (sizes == neighbours + 1).all() and (index.sizes(seeds) == seeds + 1).all()


def test_batches_thousands_of_long_seeds_into_one_query():
    n_seeds, n_terms = 4000, 1500
    doc_ids = np.arange(n_seeds)
    terms = pa.array([np.arange(n, n + n_terms) for n in doc_ids])
    seeds = pa.record_batch({"place": doc_ids, "number": doc_ids, "terms": terms})
    tracemalloc.start()
    try:
        queries = list(bm25._build_queries(bm25._TERMS_PER_QUERY, iter([seeds])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(queries) == 1 and peak_bytes < 8 * n_seeds * n_terms
    query = bm25.Query.from_struct(queries[0]["query"][0])
    assert (
        list(query.seeds) == list(doc_ids) and query.n_askers.sum() == n_seeds * n_terms
    )


@pytest.mark.parametrize("dense_speedup", [0, 30])
def test_search_in_small_batches_finds_all_neighbours(monkeypatch, dense_speedup):
    monkeypatch.setattr(bm25, "_DENSE_SPEEDUP", dense_speedup)
    monkeypatch.setattr(bm25, "_DOCUMENTS_AT_ONCE", 7)
    monkeypatch.setattr(bm25, "_TERMS_AT_ONCE", 500)
    monkeypatch.setattr(bm25, "_PAIRS_AT_ONCE", 100)
    texts = [generate_text(n % 100, n % 50, 200) for n in range(300)]
    doc_ids = np.arange(300)
    unweighted = bm25.Shard.of(pa.array(texts), doc_ids, doc_ids)
    unused = doc_ids % 7 > 0
    shard = unweighted.weighted(
        unweighted.n_postings, len(texts), int(unweighted.weights.sum())
    )
    [row] = bm25._build_queries(
        10**6, iter([pa.record_batch({"place": doc_ids, **shard.describe(doc_ids)})])
    )
    query = bm25.Query.from_struct(row["query"][0])

    scores = np.hstack(list(shard.scores(query, unused)))
    assert scores == pytest.approx(brute_force_bm25_scores(texts)[:, unused])
    ranks, sizes = bm25._search([shard], query, np.packbits(unused), 10)
    distances = (doc_ids[unused] - doc_ids[:, None] - 1) % len(texts)
    expected = doc_ids[unused][np.lexsort([distances, -scores])[:, :10]]
    assert np.array_equal(bm25._select_top_k(ranks, sizes, 10)[1], expected)


def test_search_prunes_only_candidates_outside_top_k(monkeypatch):
    monkeypatch.setattr(bm25, "_DOCUMENTS_AT_ONCE", 16)
    texts = [generate_text(n % 400, n % 200, 300) for n in range(800)]
    doc_ids = np.arange(800)
    unweighted = bm25.Shard.of(pa.array(texts), doc_ids, doc_ids)
    unused = doc_ids % 7 > 0
    shard = unweighted.weighted(
        unweighted.n_postings, len(texts), int(unweighted.weights.sum())
    )
    seeds = np.array([0, 1, 5, *range(150, 200)])
    query = bm25.Query.of(seeds, shard.describe(seeds)["terms"])
    exhaustive_scores = np.hstack(list(shard.scores(query, unused)))
    original_admit = bm25._TopKBuffer.admit
    n_scored = []

    def spy_admit(top_k_buffer, scores: np.ndarray, block: np.ndarray) -> None:
        n_scored.append(np.count_nonzero(scores))
        original_admit(top_k_buffer, scores, block)

    monkeypatch.setattr(bm25._TopKBuffer, "admit", spy_admit)
    _, neighbours = bm25._select_top_k(
        *bm25._search([shard], query, np.packbits(unused), 9), 9
    )
    distances = (doc_ids[unused] - seeds[:, None] - 1) % len(texts)
    assert np.array_equal(
        neighbours, doc_ids[unused][np.lexsort([distances, -exhaustive_scores])[:, :9]]
    )
    assert sum(n_scored) < 0.8 * np.count_nonzero(exhaustive_scores)


@pytest.mark.parametrize("at_once", [2, 256])
def test_fills_window_with_top_neighbours_across_shards(spark, monkeypatch, at_once):
    monkeypatch.setattr(packing, "NEIGHBOURS_AT_ONCE", at_once, raising=False)
    texts = [generate_text(n, 300 + 20 * n, 3000) for n in range(16)]
    chunks = pack(
        documents(spark, enumerate(texts)), window=100_000, shard_bytes=8000
    ).collect()
    seed, *neighbours = [
        chunk.doc_id for chunk in sorted(chunks, key=lambda chunk: chunk.offset)
    ]
    assert neighbours == [
        n for n in np.argsort(-brute_force_bm25_scores(texts)[seed]) if n != seed
    ]


def test_index_compaction_drops_used_documents_and_preserves_results(spark):
    def list_index_files() -> set[Path]:
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob(
                "centavo-index-*/*/part-*"
            )
        )

    texts = [generate_text(n, 100, 50 + 20 * n) for n in range(200)]
    existing_files = list_index_files()
    index = build_bm25_index(spark, texts, 4)
    doc_ids = np.arange(200)
    seeds = np.array([3, 160])
    unused = (doc_ids >= 100) & (doc_ids % 3 == 0)
    expected = index.neighbours(seeds, unused, 10)
    bytes_before = sum(
        path.stat().st_size for path in list_index_files() - existing_files
    )
    index.retain(unused | np.isin(doc_ids, seeds))
    assert (
        sum(path.stat().st_size for path in list_index_files() - existing_files)
        < 0.7 * bytes_before
    )
    assert np.array_equal(index.neighbours(seeds, unused, 10), expected)


def test_stored_shard_uses_under_two_bytes_per_posting():
    texts = [generate_text(n, 200, 2000) for n in range(500)]
    doc_ids = np.arange(500)
    row = bm25.count_terms(pa.array(texts), doc_ids, doc_ids)
    assert pa.table(row).nbytes < 2 * sum(len(set(text.split())) for text in texts)


def test_cleans_up_shuffle_files_of_completed_steps(spark):
    def list_shuffle_files() -> set[Path]:
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        local_dirs = [Path(directory) for directory in disk_manager.localDirsString()]
        return {
            path
            for directory in local_dirs
            for path in directory.glob("*/shuffle_*.data")
        }

    docs = materialize(
        documents(spark, [(n, generate_text(n, 300, 5000)) for n in range(200)])
    )
    existing_files = list_shuffle_files()
    pack(docs, window=100_000, shard_bytes=100_000)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        < 20_000
    )


@pytest.mark.parametrize("end_id", [2**16 - 1, 2**16])
def test_preserves_token_ids_across_uint16_boundary(spark, end_id):
    path = tokenizer_file(PACKING_TOKENIZER)
    chunks = packing.pack_documents(
        documents(spark, [(0, "some words")]), path, end_id
    ).collect()
    ids = Tokenizer.from_file(path).encode("some words", add_special_tokens=False).ids
    assert joined(chunks, "doc_id", "start") == {0: [*ids, end_id]}


def test_packs_shards_without_terms(spark):
    chunks = pack(
        documents(spark, [(n, None) for n in range(200)]), window=64, shard_bytes=30_000
    )
    sizes = Counter(chunk.sequence_id for chunk in chunks.collect())
    assert sorted(sizes.values()) == [8, 64, 64, 64]


def test_low_weight_terms_in_long_query_contribute_to_ranking():
    high_tf_text, low_tf_text = (
        " ".join(f"{prefix}{n}" for n in range(k))
        for prefix, k in (("a", 40), ("b", 300))
    )
    texts = [
        f"{high_tf_text} {high_tf_text} {low_tf_text}",
        "unrelated",
        high_tf_text,
        low_tf_text,
    ]
    assert list(np.argsort(-compute_scores(texts, 0))) == [0, 3, 2, 1]


def test_packs_null_and_duplicate_rows_and_pads_last_sequence(spark):
    rows = [(None, None), (None, ""), *[(7, " ")] * 5]
    chunks = pack(
        with_conflicting_columns(documents(spark, rows), "part", "tie"), window=4
    )
    assert Counter(collect_rows(chunks.select("doc_id", "length"))) == {
        (None, 1): 2,
        (7, 1): 5,
    }
    sequences = sorted(
        collect_rows(packing.assemble_sequences(chunks, pad_id=9, window=4))
    )
    assert [
        (list(np.frombuffer(ids, packing.TOKEN)), *rest) for _, ids, *rest in sequences
    ] == [
        ([EOS_TOKEN_ID] * 4, 4, [0, 1, 2, 3]),
        ([EOS_TOKEN_ID, EOS_TOKEN_ID, EOS_TOKEN_ID, 9], 3, [0, 1, 2]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(pack(documents(spark, []))) == []
