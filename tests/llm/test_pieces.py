"""Tests for chunked SentencePiece encoding against the reference library, and the max-plus scan."""

import itertools
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from centavo.llm import maxplus, pieces
from centavo.llm.plans import PIECE_MODEL
from centavo.llm.tables import tokenizer_file
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> str:
    return tokenizer_file(PIECE_MODEL)


def make_edge_case_texts() -> list[str | None]:
    """Build edge-case texts, including runs whose tokenization depends on a distant start offset."""
    rng = random.Random(0)
    fragments = [
        *"ab -=\n\t日𠀀😀é",
        "  ",
        "the",
        "ing",
        "tion",
        "international",
        "</s>",
        "....",
    ]
    return [
        *EDGE_CASE_TEXTS,
        *(
            prefix + unit * 333
            for prefix in ("", "x", " ")
            for unit in ("-", " ", "a", "ab", "𠀀")
        ),
        *("".join(rng.choices(fragments, k=length)) for length in range(0, 400, 4)),
        "The quick brown fox jumps over the lazy dog.  " * 40,
    ]


@pytest.mark.parametrize("chunk_chars", [16, 37])
def test_chunked_encoding_matches_sentencepiece_and_round_trips(
    spark, model, chunk_chars
):
    tokenizer = SentencePieceProcessor(model_file=model)
    texts = make_edge_case_texts()
    encoded = pieces.encode(documents(spark, enumerate(texts)), model, chunk_chars)
    actual = sorted(collect_rows(pieces.decode(encoded, model)))
    ids = [None if text is None else tokenizer.encode(text) for text in texts]
    assert actual == list(zip(itertools.count(), ids, texts))


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize piece scores as a SentencePiece model protobuf. The model type defaults to unigram."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        score_and_type = struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type)
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    return encode_piece("<unk>", 0, piece_type=2) + b"".join(
        itertools.starmap(encode_piece, scores.items())
    )


def test_unigram_segmentation_is_globally_optimal(spark, tmp_path):
    # The vocabulary and its scores are synthetic.
    rng = random.Random(0)
    path = tmp_path / "unigram.model"
    tokens = [
        "".join(p)
        for size in range(1, 5)
        for p in itertools.product("abc", repeat=size)
    ]
    scores = {
        token: -rng.randrange(64, 640) / 64 for token in [*tokens, "▁", "▁a", "▁bc"]
    }
    path.write_bytes(build_unigram_model(scores))
    texts = [
        "".join(rng.choices("abc ", [9, 9, 9, 1], k=length))
        for length in range(0, 300, 3)
    ]
    tokenizer = SentencePieceProcessor(model_file=str(path))
    encoded = pieces.encode(
        documents(spark, enumerate(texts)), str(path), chunk_chars=5
    )
    decoded = sorted(collect_rows(pieces.decode(encoded, str(path))))
    for (_, ids, text), reference_ids in zip(
        decoded, tokenizer.encode(texts), strict=True
    ):
        assert sum(tokenizer.get_score(ids)) == sum(tokenizer.get_score(reference_ids))
        assert text == tokenizer.decode(reference_ids)


def test_large_duplicate_rows_preserve_other_columns(spark, model):
    large_text = generate_text("giant", 40_000) + "▁mark"
    tokenizer = SentencePieceProcessor(model_file=model)
    docs = with_conflicting_columns(
        documents(spark, [(None, large_text), (None, large_text), (1, "")]),
        "ids",
        "number",
    )
    encoded = pieces.encode(docs, model)
    assert_conflicting_columns_preserved(encoded)
    expected = [([], 1), *[(tokenizer.encode(large_text), None)] * 2]
    assert sorted(collect_rows(encoded.select("ids", "doc_id"))) == expected


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    rng = random.Random(0)
    tokenizer = SentencePieceProcessor(model_file=model)
    id_pool = [*range(300), *[0, 1, 2, 28705] * 20]
    id_lists = [rng.choices(id_pool, k=length % 7) for length in range(500)]
    decoded = pieces.decode(
        table(spark, "ids array<int>", zip([*id_lists, [-1, None, 10**6]])), model
    )
    assert [text for _, text in collect_rows(decoded)] == [
        *map(tokenizer.decode, [*id_lists, [0, 0, 0]])
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        collect_rows(pieces.decode(pieces.encode(documents(spark, []), model), model))
        == []
    )


@pytest.mark.parametrize("length", range(1, 8))
def test_maxplus_scan_finds_max_weight_path(length):
    rng = random.Random(length)
    cells = list(itertools.product(range(3), repeat=2))
    matrices = [
        {cell: rng.random() for cell in rng.sample(cells, 7)} for _ in range(length)
    ]

    def path_weight(path: tuple) -> float:
        return sum(
            matrix.get(edge, -99) for matrix, edge in zip(matrices, zip(path, path[1:]))
        )

    best_path = max(itertools.product(range(3), repeat=length + 1), key=path_weight)
    assert maxplus.find_best_path(matrices) == list(best_path)
