"""Tokenization from a `tokenizers` definition, caching words to minimize tokenizer calls."""

import gc
import json
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from centavo.llm import arrays
from centavo.llm.words import ID_LIST_TYPE, WordCache, Words

_CACHE_BYTES = 24 * 2**20
_WORDS_PER_CALL = 128
_BRACKETED_PATTERN = re.compile(r"[<\[][^\s.,]*")
_PLAIN_WORD_PATTERN = re.compile("[a-z]+")
# Normalizers and pre-tokenizers known not to modify or split a plain word.
_WORD_PRESERVING_STEPS = [
    *(
        {"type": step_type}
        for step_type in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    *(
        {"type": step_type}
        for step_type in ("BertNormalizer", "BertPreTokenizer", "Whitespace")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


class Encoder:
    """Produces the same token ids as tokenizing whole texts, without adding special tokens.

    If the tokenizer discards whitespace, words are encoded individually and cached. If it is also
    case-insensitive and splits on punctuation, `Word`, `word,` and `word` share a cache entry.
    Plain words (a-z only) go directly to the model if no earlier pipeline step can modify them.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._of_words, _CACHE_BYTES)
        self._drops_space = self._reads_alike(
            " of  it\t1\n2\x0b.\x0c,\r\nx ", "of it 1 2 . , x"
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        all_bracketed = all(
            _BRACKETED_PATTERN.fullmatch(token.content) for token in added_tokens
        )
        self._folds = self._reads_alike("Ab. Cd,", "ab . cd ,") and all_bracketed
        steps = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._keeps_plain = all_bracketed and all(
            step is None or _preserves_plain_words(json.loads(step.__getstate__()))
            for step in steps
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self._drops_space:
            encode = self._tokenizer.encode
            ids = [
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            ]
            return pa.array(ids, ID_LIST_TYPE)
        words = Words.of(texts)
        dict_array = words.strings().dictionary_encode()
        unnormalized = dict_array.dictionary, np.arange(len(dict_array.dictionary) + 1)
        ids_by_word = self._cache.ids(
            *(_normalize_words(dict_array.dictionary) if self._folds else unnormalized)
        )
        return arrays.concat_lists(ids_by_word.take(dict_array.indices), words.bounds)

    def _reads_alike(self, text: str, words: str) -> bool:
        """Check whether `text` pre-tokenizes the same as `words` processed one word at a time."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(value: str) -> list[str]:
            value = normalizer.normalize_str(value) if normalizer else value
            return (
                [part for part, _ in pre_tokenizer.pre_tokenize_str(value)]
                if pre_tokenizer
                else [value]
            )

        return preprocess(text) == [
            part for word in words.split() for part in preprocess(word)
        ]

    def _of_words(self, words: list[str]) -> pa.ListArray:
        if not self._keeps_plain:
            return self._by_all_steps(words)
        is_plain = np.array(
            [bool(_PLAIN_WORD_PATTERN.fullmatch(word)) for word in words]
        )
        plain_ids = self._by_model(compress(words, is_plain))
        other_ids = self._by_all_steps(list(compress(words, ~is_plain)))
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _by_model(self, words: Iterable[str]) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = array("i"), array("i", [0])
        for word in words:
            ids.fromlist([token.id for token in tokenize(word)])
            offsets.append(len(ids))
        return arrays.to_list_array(np.asarray(ids), np.asarray(offsets))

    def _by_all_steps(self, words: list[str]) -> pa.ListArray:
        ids = array("i")
        word_ids = array("i")
        token_counts = []
        chunk_starts = range(0, len(words), _WORDS_PER_CALL)
        for start in chunk_starts:
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoding.ids)
            word_ids.extend(encoding.word_ids)
            token_counts.append(len(encoding))
        offsets = np.searchsorted(
            np.repeat(chunk_starts, token_counts) + word_ids, np.arange(len(words) + 1)
        )
        return arrays.to_list_array(np.asarray(ids), offsets)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the process-wide encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def release_encoder() -> None:
    """Free the process-wide encoder, forcing GC because it has a reference cycle with its cache."""
    if encoder_for.cache_info().currsize:
        encoder_for.cache_clear()
        gc.collect()


def get_max_token_id(definition: str) -> int:
    """Return the largest token id in the tokenizer's vocabulary."""
    return max(Tokenizer.from_str(definition).get_vocab().values(), default=0)


def _preserves_plain_words(step: dict) -> bool:
    """Check whether a normalizer or pre-tokenizer leaves every plain word unchanged."""
    if step["type"] == "Sequence":
        return all(
            map(
                _preserves_plain_words,
                step.get("normalizers", step.get("pretokenizers")),
            )
        )
    return any(
        known_step.items() <= step.items() for known_step in _WORD_PRESERVING_STEPS
    )


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase each word's first letter and split off a trailing period or comma.

    Return the parts and each word's offsets into them. Only characters adjacent to ASCII letters
    are affected, since Unicode normalization cannot combine those.
    """
    data, offsets = arrays.to_utf8_buffers(words)
    is_letter = np.append((data | 0x20) - np.uint8(ord("a")) < 26, False)
    first, last = offsets[:-1], offsets[1:] - 1
    data = data.copy()
    data[first[(first < last) & is_letter[first] & is_letter[first + 1]]] |= 0x20
    should_split = (
        (first < last) & is_letter[last - 1] & np.isin(data[last], list(b".,"))
    )
    part_offsets = np.insert(
        offsets, np.flatnonzero(should_split) + 1, last[should_split]
    )
    return arrays.to_arrow_slices(data, part_offsets), arrays.lengths_to_offsets(
        1 + should_split
    )
