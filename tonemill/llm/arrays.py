"""NumPy helpers for ragged arrays stored as flat values, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer, which is bijective."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def random_odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd numbers that are the same on every machine."""
    return (
        splitmix64(
            (np.arange(1, count + 1, dtype=np.uint64) + (seed << 32))
            * 0x9E3779B97F4A7C15
        )
        | 1
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each of ``starts``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with ``ufunc``, such as ``np.add`` or ``np.maximum``. Empty rows yield 0."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    result = np.zeros(len(offsets) - 1, values.dtype)
    result[non_empty_rows] = ufunc.reduceat(values, offsets[non_empty_rows])
    return result


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def slices_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split items into contiguous slices of similar weight, each exceeding ``target_weight`` by at most one item."""
    prefix_sums = counts_to_offsets(weights)
    num_slices = max(1, -(-int(prefix_sums[-1]) // target_weight))
    split_points = np.searchsorted(
        prefix_sums, np.arange(1, num_slices) * (prefix_sums[-1] / num_slices)
    )
    return [
        slice(*bounds)
        for bounds in pairwise([0, *sorted({*split_points.tolist(), len(weights)})])
    ]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(
        lengths
    )


def to_struct(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
