"""Vectorized operations on flat NumPy arrays of concatenated texts, segmented by `offsets`."""

import numpy as np
import pyarrow as pa

# Odd multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` hashes starting at each position, ignoring segment boundaries."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def find_repeated_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of windows repeated in a segment and of their first occurrences."""
    segments = segment_ids(offsets)
    positions = np.flatnonzero(remaining_lengths(offsets) >= width)
    window_keys = (window_hashes(hashes, width) + segments.view(np.uint64))[positions]
    # Prefilter with a value sort, which is much cheaper than argsort and leaves few candidates.
    sorted_keys = np.sort(window_keys)
    prefix_has_duplicate = np.zeros(2**20, bool)
    prefix_has_duplicate[sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 44] = (
        True
    )
    candidates = np.flatnonzero(
        prefix_has_duplicate[(window_keys >> 44).view(np.int64)]
    )
    _, first_indices, inverse = np.unique(
        window_keys[candidates], return_index=True, return_inverse=True
    )
    starts = positions[candidates]
    first_starts = positions[candidates[first_indices[inverse]]]
    is_repeat = (starts != first_starts) & (segments[starts] == segments[first_starts])
    return starts[is_repeat], first_starts[is_repeat]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def remaining_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the number of elements from each position (inclusive) to the end of its segment."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros(len(is_nonempty), dtype)
    totals[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    ends = lengths.cumsum()
    return (starts - ends + lengths).repeat(lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true within any range `[start, end)`."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas[:size].cumsum() > 0


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values within each segment."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_group_start)


def compress(values: np.ndarray) -> bytes:
    """Compress a numeric array with zstd, byte-shuffling first for a better compression ratio."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def decompress(data: bytes, dtype: np.dtype) -> np.ndarray:
    """Decode the output of `compress` into an array of the given `dtype`."""
    values = np.empty(int.from_bytes(data[:8], "little"), dtype)
    planes = np.frombuffer(pa.decompress(data[8:], values.nbytes, "zstd"), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(dtype.itemsize, -1)):
        values.view(np.uint8)[byte_index :: dtype.itemsize] = plane
    return values


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_arrow_slices(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.string()
) -> pa.Array:
    """Wrap the bytes between consecutive offsets in an Arrow array without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets into one list per segment."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
