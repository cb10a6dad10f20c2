"""A counting quotient filter over 64-bit fingerprints that is built and merged in bulk."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from centavo.llm import arrays


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints, each split into a quotient (the high bits) and a remainder.

    Remainders with the same quotient form a sorted run. The n-th set bit of `occupieds` is the
    quotient of the run that ends at the n-th set bit of `run_ends`. The filter is immutable, so
    runs are stored contiguously. Each distinct fingerprint uses one slot regardless of its count.
    """

    quotient_bits: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    counters: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "QuotientFilter":
        """Build a counting filter from a non-empty array of fingerprints."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Sum counts across filters of any size, resizing by moving remainder bits to the quotient."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(
            fingerprints, kind="stable"
        )  # Merges the already sorted inputs
        group_starts = arrays.find_group_starts(fingerprints[order])
        return cls._of_sorted(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_lengths = np.diff(_find_set_bits(self.run_ends), prepend=-1)
        quotients = np.repeat(_find_set_bits(self.occupieds), run_lengths).astype(
            np.uint64
        )
        remainders = np.frombuffer(self.remainders, "<u8")
        counts = np.frombuffer(self.counters, "<i8")
        return quotients << (64 - self.quotient_bits) | remainders, counts

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "QuotientFilter":
        n_slots = len(fingerprints)
        quotient_bits = n_slots.bit_length()
        quotients, remainders = np.divmod(
            fingerprints, np.uint64(2 ** (64 - quotient_bits))
        )
        run_starts = arrays.find_group_starts(quotients)
        return cls(
            quotient_bits,
            _bitmap(quotients[run_starts], 2**quotient_bits),
            _bitmap(np.append(run_starts[1:], n_slots) - 1, n_slots),
            remainders.astype("<u8").tobytes(),
            counts.astype("<i8").tobytes(),
        )


def _bitmap(indices: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[indices] = True
    return np.packbits(bits).tobytes()


def _find_set_bits(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
