"""SentencePiece encoding and decoding, using a distributed max-plus scan for large documents.

A long text is split into chunks at fixed offsets, even in the middle of a word. The state at each
boundary is the piece that covers the next character. A chunk's transfer matrix has an entry for a
pair of states if encoding from the start of the first to the end of the second reproduces both
pieces. In a BPE model, spans that agree on their overlapping piece combine into the encoding of
the full text, so there is exactly one path through a text's matrices. The max-plus product finds
that path, and each chunk is then encoded independently between its two states. The resulting ids
match SentencePiece's output for the full text.

In a unigram model, every pair of states has an entry holding the score of the best segmentation
between them, and the product finds the best segmentation of the full text. SentencePiece may break
ties between equally scored segmentations differently.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from centavo.distributed.lookup import get_shuffle_partitions
from centavo.distributed.materialize import materialize
from centavo.llm import arrays, frames, maxplus, tasks
from centavo.llm.words import ID_LIST_TYPE, WordCache

_CACHE_BYTES = 8 * 2**20
_SPACE_MARK = "▁"
_WORD_END_PATTERN = re.compile("[^ ] ")

# In a protocol buffer, later fields override earlier ones. Appending these bytes to a model sets
# its normalizer_spec (3) to add_dummy_prefix (3) = false and remove_extra_whitespaces (4) = false.
_PRESERVE_WHITESPACE_PROTO = bytes([3 << 3 | 2, 4, 3 << 3, 0, 4 << 3, 0])

_STATE_TYPE = "struct<back: int, length: int>"
_CHUNK_TYPE = "struct<before: string, text: string, after: string>"
_MATRIX_TYPE = (
    f"array<struct<first: {_STATE_TYPE}, last: {_STATE_TYPE}, weight: double>>"
)
_SPLIT_POINTS_TYPE = "array<struct<back: int, next_back: int>>"


def encode(docs: DataFrame, model_file: str, chunk_chars: int = 2**15) -> DataFrame:
    """Replace the `text` column with its token `ids`, using a BPE or unigram model.

    Texts longer than `chunk_chars` bytes are distributed across the cluster in chunks of that many
    characters; shorter texts are encoded without a shuffle. Null text yields null ids, and empty
    text yields an empty array. Duplicate rows are allowed, other columns are passed through, and
    any existing `ids` column is overwritten.
    """
    model, longest_piece = _broadcast_model(docs, model_file)
    if chunk_chars < longest_piece:
        raise ValueError(
            f"a chunk must hold the longest piece, of {longest_piece} characters"
        )
    input_df = frames.alias_passthrough_columns(docs, "text")
    n_bytes = F.octet_length(frames.text_or_empty())
    short_docs = input_df.filter(n_bytes <= chunk_chars)
    short_encoded = tasks.with_arrow_column(
        short_docs, "ids", "array<int>", partial(_encode_texts, model), "text"
    )
    long_encoded = _encode_by_scan(
        input_df.filter(n_bytes > chunk_chars), model, chunk_chars
    )
    encoded = short_encoded.unionByName(long_encoded, allowMissingColumns=True)
    return frames.restore_passthrough_columns(encoded, docs, ids=F.col("ids")).drop(
        "text"
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` into a `text` column, overwriting any existing column of that name.

    This inverts `encode` up to the model's normalisation, which at minimum treats U+2581 as a
    space. A null `ids` array yields null text. Null or out-of-vocabulary ids decode to the unknown
    piece, and each invalid UTF-8 byte decodes to U+FFFD.
    """
    decode_fn = partial(_decode_ids, _broadcast_model(encoded, model_file)[0])
    decoded = tasks.with_arrow_column(
        frames.alias_passthrough_columns(encoded, "ids"),
        "text",
        "string",
        decode_fn,
        "ids",
    )
    return frames.restore_passthrough_columns(decoded, encoded, text=F.col("text"))


def _broadcast_model(df: DataFrame, model_file: str) -> tuple[Broadcast, int]:
    model_bytes = Path(model_file).read_bytes()
    return (
        df.sparkSession.sparkContext.broadcast(model_bytes),
        _load_vocabulary(model_bytes).longest_piece,
    )


def _encode_by_scan(
    long_docs: DataFrame, model: Broadcast, chunk_chars: int
) -> DataFrame:
    """Encode long texts in chunks, storing passthrough columns only on each text's first chunk."""
    passthrough_cols = [name for name in long_docs.columns if name != "text"]
    chunk_keys = ["key", "number"]
    split_fn = partial(_split_texts, model, chunk_chars)
    chunks = materialize(
        tasks.with_arrow_column(
            long_docs, "chunks", f"array<{_CHUNK_TYPE}>", split_fn, "text"
        )
        .withColumn("key", F.monotonically_increasing_id())
        .select(
            "key", *passthrough_cols, F.posexplode("chunks").alias("number", "chunk")
        )
        .withColumns(
            {
                name: F.when(F.col("number") == 0, F.col(name))
                for name in passthrough_cols
            }
        )
    )
    n_partitions = get_shuffle_partitions(chunks.sparkSession)
    repartitioned = chunks.select(*chunk_keys, "chunk").repartition(
        n_partitions, *chunk_keys
    )

    matrices = tasks.with_arrow_column(
        repartitioned,
        "matrix",
        _MATRIX_TYPE,
        partial(_compute_transfer_matrices, model),
        "chunk",
    )
    best_paths = tasks.with_arrow_column(
        _collect_ordered_chunks(matrices, "matrix"),
        "cuts",
        _SPLIT_POINTS_TYPE,
        _find_split_points,
        "matrix",
    )
    split_points = frames.materialize_and_clean_shuffle(
        best_paths.select("key", F.posexplode("cuts").alias("number", "cut"))
    )

    chunks_with_splits = repartitioned.join(
        split_points.hint("shuffle_hash"), chunk_keys
    )
    encode_fn = partial(_encode_chunks, model)
    encoded_chunks = tasks.with_arrow_column(
        chunks_with_splits, "ids", "array<int>", encode_fn, "chunk", "cut"
    )
    passthrough_df = chunks.filter(F.col("number") == 0).select(
        "key", *passthrough_cols
    )
    joined = _collect_ordered_chunks(encoded_chunks, "ids").join(
        passthrough_df.hint("merge"), "key"
    )
    return joined.select(*passthrough_cols, F.flatten("ids").alias("ids"))


def _collect_ordered_chunks(chunks: DataFrame, column: str) -> DataFrame:
    """Collect `column` per text in chunk order. Each list is no larger than the text's output."""
    ordered = F.sort_array(F.collect_list(F.struct("number", column)))
    return chunks.groupBy("key").agg(ordered[column].alias(column))


def _encode_texts(model: Broadcast, texts: pa.Array) -> pa.Array:
    vocabulary = _load_vocabulary(model.value)
    ids = vocabulary.encode(
        [vocabulary.normalise(text or "") for text in texts.to_pylist()]
    )
    return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())


def _split_texts(model: Broadcast, chunk_chars: int, texts: pa.Array) -> pa.Array:
    vocabulary = _load_vocabulary(model.value)

    def iter_chunks(text: str) -> Iterator[dict[str, str]]:
        for start in range(0, max(len(text), 1), chunk_chars):
            end = start + chunk_chars
            context_chars = vocabulary.longest_piece
            before = text[max(start - context_chars, 0) : start]
            after = text[end : end + context_chars]
            yield {"before": before, "text": text[start:end], "after": after}

    return pa.array(
        [list(iter_chunks(vocabulary.normalise(text))) for text in texts.to_pylist()]
    )


def _compute_transfer_matrices(model: Broadcast, chunks: pa.Array) -> pa.Array:
    def serialize_matrix(matrix: maxplus.Matrix) -> list[dict]:
        return [
            {"first": first._asdict(), "last": last._asdict(), "weight": weight}
            for (first, last), weight in matrix.items()
        ]

    vocabulary = _load_vocabulary(model.value)
    return pa.array(
        [serialize_matrix(vocabulary.transfer(**chunk)) for chunk in chunks.to_pylist()]
    )


def _find_split_points(texts: pa.Array) -> pa.Array:
    def find_text_splits(chunks: list[list[dict]]) -> list[dict[str, int]]:
        matrices = [
            {
                (
                    _BoundaryState(**entry["first"]),
                    _BoundaryState(**entry["last"]),
                ): entry["weight"]
                for entry in entries
            }
            for entries in chunks
        ]
        lookbacks = [state.back for state in maxplus.find_best_path(matrices)]
        return [
            {"back": back, "next_back": next_back}
            for back, next_back in zip(lookbacks, lookbacks[1:])
        ]

    return pa.array([find_text_splits(chunks) for chunks in texts.to_pylist()])


def _encode_chunks(model: Broadcast, chunks: pa.Array, cuts: pa.Array) -> pa.Array:
    """Encode each chunk from the start of its boundary piece to the start of the next chunk's."""
    spans = []
    for chunk, split_point in zip(chunks.to_pylist(), cuts.to_pylist()):
        text = chunk["before"] + chunk["text"]
        spans.append(
            text[
                len(chunk["before"])
                - split_point["back"] : len(text)
                - split_point["next_back"]
            ]
        )
    return _load_vocabulary(model.value).encode(spans)


def _decode_ids(model: Broadcast, ids: pa.ListArray) -> pa.Array:
    return pa.array(
        _load_vocabulary(model.value).decode(ids),
        pa.string(),
        mask=np.asarray(ids.is_null()),
    )


class _BoundaryState(NamedTuple):
    """A piece that starts `back` characters before a boundary. Empty at either end of a text."""

    back: int
    length: int


_TERMINAL_STATE = _BoundaryState(0, 0)


class _Vocabulary:
    """SentencePiece model wrapper for normalised text, with plain spaces in place of U+2581."""

    def __init__(self, model: bytes):
        self._whole = SentencePieceProcessor(model_proto=model)
        self._bare = SentencePieceProcessor(
            model_proto=model + _PRESERVE_WHITESPACE_PROTO, num_threads=1
        )
        self._cache = WordCache(self._encode_words, _CACHE_BYTES)

        ids = range(self._whole.get_piece_size())
        self._texts = {i: self._piece_text(i) for i in ids if self._is_ordinary(i)}
        self._pieces = set(self._texts.values())
        if any(map(_WORD_END_PATTERN.search, self._pieces)):
            raise ValueError("the model has pieces that span words")
        self.longest_piece = max(map(len, self._pieces))
        self._scores = np.array(self._whole.get_score(list(ids)))
        self._surfaces = pa.array([self._surface(i) for i in ids], pa.binary())
        self._adds_space = self.normalise("a") == " a"
        self._stretch = (
            self._best_stretch if _is_unigram(self._bare) else self._merged_stretch
        )

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation, which usually adds a leading space."""
        return self._whole.normalize(text).replace(_SPACE_MARK, " ")

    def encode(self, spans: list[str]) -> pa.ListArray:
        """Encode normalised spans word by word, keeping each word's leading spaces."""
        data, span_offsets = arrays.to_utf8_buffers(pa.array(spans, pa.string()))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[span_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return self._cache.ids(
            arrays.to_arrow_slices(data, word_offsets),
            np.searchsorted(word_offsets, span_offsets),
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text."""
        ids, row_offsets = id_lists.flatten().fill_null(
            -1
        ).to_numpy(), arrays.list_offsets(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._whole.unk_id()
        )
        surfaces = self._surfaces.take(ids)
        _, byte_offsets, data = surfaces.buffers()
        row_bytes = arrays.to_arrow_slices(
            data, np.frombuffer(byte_offsets, np.int32)[row_offsets], pa.binary()
        )
        return [
            _decode_utf8_lossy(content[self._has_added_space(ids[start:end]) :])
            for content, start, end in zip(
                row_bytes.to_pylist(), row_offsets, row_offsets[1:]
            )
        ]

    def transfer(self, before: str, text: str, after: str) -> maxplus.Matrix:
        """Compute a chunk's transfer matrix from its text and surrounding context.

        No piece spans words, so interior words add the same score to every path and are skipped.
        """
        window = before + text + after
        start = len(before)
        end = len(before) + len(text)
        start_states = self._states(window, start) if before else [_TERMINAL_STATE]
        end_states = self._states(window, end) if after else [_TERMINAL_STATE]
        first_word_end = _WORD_END_PATTERN.search(window, start, end)
        if not first_word_end:
            return self._stretch(window, start, start_states, end, end_states)
        last_word_start = len(window[: window.rindex(" ", start, end)].rstrip(" "))
        head = self._stretch(
            window, start, start_states, first_word_end.start() + 1, [_TERMINAL_STATE]
        )
        tail = self._stretch(
            window, last_word_start, [_TERMINAL_STATE], end, end_states
        )
        return maxplus.multiply(head, tail)[0]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return pa.array(self._bare.encode(words), ID_LIST_TYPE)

    def _states(self, text: str, boundary: int) -> list[_BoundaryState]:
        """List candidate pieces covering `text[boundary]`, including that character on its own."""
        return [
            _BoundaryState(back, length)
            for back in range(min(self.longest_piece, boundary + 1))
            for length in range(
                back + 1, min(self.longest_piece, len(text) - boundary + back) + 1
            )
            if length == 1
            or text[boundary - back : boundary - back + length] in self._pieces
        ]

    def _best_stretch(
        self,
        text: str,
        start: int,
        start_states: list[_BoundaryState],
        end: int,
        end_states: list[_BoundaryState],
    ) -> maxplus.Matrix:
        """Build a unigram transfer matrix of the best scores between boundary piece starts."""

        @cache
        def compute_best_score(back: int, next_back: int) -> float:
            ids = self._bare.encode(text[start - back : end - next_back])
            return float(self._scores[ids].sum())

        return {
            (first, last): compute_best_score(first.back, last.back)
            for first in start_states
            for last in end_states
        }

    def _merged_stretch(
        self,
        text: str,
        start: int,
        start_states: list[_BoundaryState],
        end: int,
        end_states: list[_BoundaryState],
    ) -> maxplus.Matrix:
        """Build a BPE transfer matrix, encoding each distinct span defined by the states once."""
        matrix = {}
        for back in {state.back for state in start_states}:
            for lookahead in {state.length - state.back for state in end_states}:
                ids = self._bare.encode(text[start - back : end + lookahead])
                first = last = _TERMINAL_STATE
                if start_states != [_TERMINAL_STATE]:
                    first = _BoundaryState(back, self._length(ids[0]))
                if end_states != [_TERMINAL_STATE]:
                    length = self._length(
                        ids.pop()
                    )  # The last piece is scored in the next chunk
                    last = _BoundaryState(length - lookahead, length)
                if first in start_states and last in end_states:
                    matrix[first, last] = float(self._scores[ids].sum())
        return matrix

    def _length(self, piece_id: int) -> int:
        """Return a piece's length in characters. Byte and unknown pieces count as one."""
        return len(self._texts[piece_id]) if piece_id in self._texts else 1

    def _has_added_space(self, ids: Sequence[int]) -> bool:
        first_id = next(
            (i for i in map(int, ids) if not self._whole.is_control(i)), None
        )
        return self._adds_space and self._texts.get(first_id, "").startswith(" ")

    def _is_ordinary(self, piece_id: int) -> bool:
        model = self._whole
        return not (
            model.is_control(piece_id)
            or model.is_byte(piece_id)
            or model.is_unknown(piece_id)
        )

    def _piece_text(self, piece_id: int) -> str:
        return self._whole.id_to_piece(piece_id).replace(_SPACE_MARK, " ")

    def _surface(self, piece_id: int) -> bytes:
        if self._whole.is_byte(piece_id):
            return bytes([int(self._piece_text(piece_id).strip("<>"), 16)])
        return (self._texts.get(piece_id) or self._whole.decode([piece_id])).encode()


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _decode_utf8_lossy(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", content.decode(errors="surrogateescape"))


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> _Vocabulary:
    return _Vocabulary(model)
