"""Vectorized word splitting for batches of text, without creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from centavo.llm import arrays

ID_LIST_TYPE = pa.list_(pa.int32())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_PADDING = np.full(8, ord(" "), np.uint8)
_MAX_SHORT_WORD_BYTES = 32


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """A batch of texts split on ASCII whitespace. Null texts contain no words."""

    data: np.ndarray  # concatenated UTF-8 texts, each prefixed with a space
    text_bounds: np.ndarray  # byte offsets of the texts
    edges: np.ndarray  # interleaved start and end byte offsets of the words
    bounds: np.ndarray  # word offsets of the texts

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes | None = None) -> "Words":
        """Split texts into words, after applying an optional byte translation table."""
        prefixed = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " "
        )
        data, text_offsets = arrays.to_utf8_buffers(prefixed)
        if translation:
            data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        data = np.concatenate([data, _PADDING])
        space_mask = is_space(data)
        edges = np.flatnonzero(space_mask[1:] != space_mask[:-1])
        edges += 1
        return cls(
            data,
            text_offsets,
            edges,
            np.searchsorted(edges, text_offsets, "right") // 2,
        )

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def starts(self) -> np.ndarray:
        """The start byte offset of each word."""
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end byte offset of each word."""
        return self.edges[1::2]

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices`, or all words by default."""
        indices = np.arange(len(self)) if indices is None else indices
        return arrays.to_arrow_slices(
            self.data, np.append(self.edges, len(self.data))
        ).take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        return _hash_byte_ranges(self.data, self.starts, self.ends)


class WordCache:
    """Cache of token ids by word, to avoid tokenizing the same word repeatedly.

    When it exceeds `most_bytes`, it retains only entries that have had a hit in a later batch.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray], most_bytes: int):
        self._encode = encode
        self._most_bytes = most_bytes
        # Entry 0 is a sentinel (empty word, maximum hash) that keeps binary searches in bounds.
        self._words = pa.array([""])
        self._ids = pa.array([[]], ID_LIST_TYPE)
        self._reused = np.zeros(1, bool)
        self._sorted_hashes = ~np.zeros(1, np.uint64)
        self._entries = np.zeros(1, np.int32)

    def ids(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids for each text, given the flattened words and per-text offsets."""
        if self._words.nbytes + self._ids.nbytes > self._most_bytes:
            self._evict()
        dict_array = words.dictionary_encode()
        return arrays.concat_lists(
            self._of_distinct(dict_array.dictionary).take(dict_array.indices), offsets
        )

    def _of_distinct(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.to_utf8_buffers(words)
        hashes = _hash_byte_ranges(
            np.concatenate([data, _PADDING]), offsets[:-1], offsets[1:]
        )
        order = np.argsort(hashes)
        slots = np.searchsorted(self._sorted_hashes, hashes[order])
        entries = np.empty(len(words), np.int32)
        entries[order] = self._entries[slots]
        is_hit = np.asarray(pc.equal(self._words.take(entries), words))
        self._reused[entries[is_hit]] = True

        misses = order[~is_hit[order]]
        slots = slots[~is_hit[order]]
        if len(misses):
            entries[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(words.take(misses).to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._reused = np.append(self._reused, np.zeros(len(misses), bool))
            self._sorted_hashes = np.insert(self._sorted_hashes, slots, hashes[misses])
            self._entries = np.insert(self._entries, slots, entries[misses])
        return self._ids.take(entries)

    def _evict(self) -> None:
        # Frequent words tend to be cached first, so keep the oldest if over half were reused.
        keep_mask = self._reused & (self._reused.cumsum() <= len(self._reused) // 2)
        keep_mask[0] = True
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._sorted_hashes = self._sorted_hashes[keep_mask[self._entries]]
        self._entries = (keep_mask.cumsum(dtype=np.int32) - 1)[
            self._entries[keep_mask[self._entries]]
        ]
        self._reused = np.zeros(len(self._words), bool)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range in 8-byte chunks. `data` must be padded at the end."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    first_chunks = chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = arrays.mix64(first_chunks ^ lengths.view(np.uint64) * arrays.GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        next_chunks = chunks[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = arrays.mix64(hashes[pending] ^ next_chunks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes
