"""Tests for the shared vectorized word operations against plain Python."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from centavo.llm.words import ID_LIST_TYPE, WordCache, Words
from tests.llm.corpora import split_words

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x0b\x00 😀", max_size=60), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_in_sliced_batch(texts):
    words = Words.of(pa.array(["before", *texts], pa.string())[1:])
    flat_words = words.strings().to_pylist()
    words_per_text = [
        flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_per_text == [split_words(text) for text in texts]


def test_hashes_distinguish_words_that_differ_in_any_byte():
    distinct = [
        "a" * n + char + "a" * m
        for n in range(45)
        for m in range(12)
        for char in "b\x00"
    ]
    hashes = Words.of(pa.array([" ".join(distinct), "\n\n".join(distinct)])).hashes()
    assert len(set(hashes)) == len(distinct)
    assert list(hashes[: len(distinct)]) == list(hashes[len(distinct) :])


def test_cache_eviction_retains_reused_words():
    def get_cache_misses(max_bytes: int) -> list[str]:
        misses = []

        def encode(uncached_words: list[str]) -> pa.ListArray:
            misses.extend(uncached_words)
            return pa.array(
                [list(word.encode()) for word in uncached_words], ID_LIST_TYPE
            )

        cache = WordCache(encode, max_bytes)
        for texts in (["ab c ab", ""], ["c d"], [""], ["ab c d"]):
            words = Words.of(pa.array(texts))
            expected = [list(text.replace(" ", "").encode()) for text in texts]
            assert cache.ids(words.strings(), words.bounds).to_pylist() == expected
        return sorted(misses)

    assert get_cache_misses(max_bytes=1000) == ["ab", "c", "d"]
    assert get_cache_misses(max_bytes=45) == ["ab", "ab", "c", "d", "d"]
