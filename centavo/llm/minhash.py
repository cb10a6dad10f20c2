"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from centavo.llm import arrays
from centavo.llm.words import Words

# Signatures keep 16 bits per MinHash value. Collisions can only cause false positives.
SIGNATURE_DTYPE = np.dtype("<u2")

_VALUES_PER_STEP = 32
_SHINGLES_IN_CACHE = 2**16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    `threshold`, where a shingle is `shingle_words` consecutive lowercased words. A pair becomes a
    candidate if it matches on any of `bands` LSH bands of `band_values` MinHash values. It is
    pruned once its posterior probability of meeting the threshold falls below `tolerance`. With
    the defaults, the false-negative rate is under 1 in 100,000 for pairs exactly at the threshold,
    and far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_values: int = 5
    tolerance: float = 1e-7

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("the threshold and the tolerance lie between 0 and 1")

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_values

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes in order and per-text offsets. A short text is a single shingle."""
        words = Words.of(pc.utf8_lower(texts))
        hashes = words.hashes()
        n_words = np.diff(words.bounds)
        window_hashes = np.append(
            arrays.window_hashes(hashes, self.shingle_words), np.uint64(0)
        )
        counts = np.maximum(n_words - self.shingle_words + 1, 1)
        shingles = window_hashes[arrays.concat_ranges(words.bounds[:-1], counts)]
        offsets = arrays.lengths_to_offsets(counts)
        for row in np.flatnonzero(n_words < self.shingle_words):
            row_hashes = hashes[words.bounds[row] : words.bounds[row + 1]]
            shingles[offsets[row]] = xxhash.xxh3_64_intdigest(row_hashes)
        return shingles, offsets

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        shingles, offsets = self.shingles(texts)
        return [
            hashes[arrays.find_group_starts(hashes)]
            for hashes in map(np.sort, np.split(shingles, offsets[1:-1]))
        ]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature matrix, with one row per text."""
        seeds = np.arange(1, self.n_values + 1, dtype=np.uint64)
        multipliers = arrays.mix64(seeds).astype(np.uint32) | 1
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.empty((self.n_values, len(offsets) - 1), np.uint32)
        chunk_bounds = np.append(
            arrays.find_group_starts(offsets[:-1] // _SHINGLES_IN_CACHE),
            len(offsets) - 1,
        )
        for start, end in zip(chunk_bounds, chunk_bounds[1:]):
            chunk = values[offsets[start] : offsets[end]]
            text_starts = offsets[start:end] - offsets[start]
            for hash_row, multiplier in zip(min_hashes, multipliers):
                np.minimum.reduceat(
                    chunk * multiplier, text_starts, out=hash_row[start:end]
                )
        return arrays.mix64(min_hashes.T.astype(np.uint64)).astype(
            SIGNATURE_DTYPE, order="C"
        )

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that the similarity meets the threshold, given a uniform prior."""
        # Compute the beta distribution's upper tail as the equivalent binomial CDF.
        n_trials, p = n_compared + 1, self.threshold
        return sum(
            math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
            for k in range(n_matches + 1)
        )

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and return the row pairs that remain candidates."""
        n_matches = np.zeros(len(left), np.int32)
        for value_slice, min_matches in self._steps:
            is_match = signatures[left, value_slice] == signatures[right, value_slice]
            n_matches += is_match.sum(axis=1, dtype=np.uint8)
            is_candidate = n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
        return left, right

    @cached_property
    def _steps(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning step."""
        steps = []
        for start in range(0, self.n_values, _VALUES_PER_STEP):
            end = min(start + _VALUES_PER_STEP, self.n_values)
            passing_counts = (
                n for n in range(end) if self.posterior(n, end) >= self.tolerance
            )
            steps.append((slice(start, end), next(passing_counts, end)))
        return steps
