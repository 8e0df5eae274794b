"""Vectorized NumPy and Arrow helpers for processing batches of texts, words and runs."""

import numpy as np
import pyarrow as pa


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integers or booleans between consecutive ``offsets``. Empty groups sum to zero."""
    return np.diff(group_offsets(values)[offsets])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(mask: np.ndarray, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values within each group."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:] & (group_ids[:-1] == group_ids[1:])
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers where each input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def first_occurrence_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each hash within its group. Hashes must be well mixed."""
    keys = hashes + group_ids.view(np.uint64)
    sort_indices = np.argsort(keys)
    is_first = np.zeros(len(keys), bool)
    sorted_keys = keys[sort_indices]
    is_first[
        np.minimum.reduceat(
            sort_indices, np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
        )
    ] = True
    return is_first


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a NumPy matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the size of each list."""
    return pa.ListArray.from_arrays(group_offsets(sizes).astype(np.int32), values)


def to_binary_array(
    data: np.ndarray, sizes: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a flat byte buffer and the size of each value."""
    offsets = pa.py_buffer(group_offsets(sizes).astype(np.int32))
    return pa.Array.from_buffers(
        data_type, len(sizes), [None, offsets, pa.py_buffer(data)]
    )
