"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# The spacing of the sampled keys a search starts from, and the number of binary search steps taken from there.
_SEARCH_STRIDE, _SEARCH_STEPS = 8, 6


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values. It is bijective, so it introduces no collisions."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be in bounds, using NumPy's fastest ``take`` mode."""
    return values.take(indices, mode="clip")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_rows(
    offsets: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat value indices of the selected rows, and the row offsets within that selection."""
    lengths = offsets[row_ids + 1] - offsets[row_ids]
    return ranges(offsets[row_ids], lengths), lengths_to_offsets(lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to 0, and booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` with each row sorted in ascending order."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    return sorted_values


def unique_per_row_with_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique values of each row, their counts within the row, and the new offsets."""
    sorted_values = sort_rows(values, offsets)
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of each row and the new offsets."""
    unique_values, _, new_offsets = unique_per_row_with_counts(values, offsets)
    return unique_values, new_offsets


def search_sorted_keys(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``keys.searchsorted(targets)`` and a mask of the targets present in ``keys``.

    ``keys`` must be sorted, non-negative and non-empty. Each target's high bits give a nearby starting index for a
    short vectorized binary search. Only the few targets in dense key clusters fall back to a full search.
    """
    sampled_keys = keys[_SEARCH_STRIDE - 1 :: _SEARCH_STRIDE]
    shift = (int(keys[-1]) // (len(sampled_keys) + 1)).bit_length()
    indices = gather(
        _SEARCH_STRIDE * lengths_to_offsets(np.bincount(sampled_keys >> shift)),
        targets >> shift,
    )
    min_dtype = np.min_scalar_type(max(keys[-1], targets.max(initial=0)))
    keys = keys.astype(min_dtype)
    targets = targets.astype(min_dtype)
    for step in reversed(range(min(_SEARCH_STEPS, len(keys).bit_length()))):
        indices += (gather(keys[(1 << step) - 1 :], indices) < targets).view(
            np.uint8
        ) * np.uint8(1 << step)
    found_keys = gather(keys, indices)
    unresolved = np.flatnonzero(found_keys < targets)
    indices[unresolved] = keys.searchsorted(targets[unresolved])
    found_keys[unresolved] = gather(keys, indices[unresolved])
    return indices, found_keys == targets


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, which must not contain nulls."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )
