"""NumPy and Arrow helpers for variable-length lists stored contiguously in a flat array."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_parent_indices(sizes) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run; a new run begins when any column changes value."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def runs(*columns: np.ndarray) -> Iterator[slice]:
    """Return one slice per run of consecutive rows that are equal in all columns."""
    return itertools.starmap(
        slice,
        itertools.pairwise([*find_run_starts(*columns).tolist(), len(columns[0])]),
    )


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit keys and return the sorted keys with their original indices.

    Sorting values is several times faster than ``argsort``, so each index is packed below its key's high bits.
    If truncation leaves keys out of order, a second sort, which is fast on nearly sorted input, corrects it.
    """
    index_bits = len(keys).bit_length()
    packed = keys.view(np.uint64) >> max(
        int(keys.max(initial=0)).bit_length() + index_bits - 64, 0
    )
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    keys = keys.take(order)
    fixup_order = (
        np.argsort(keys, kind="stable") if (keys[1:] < keys[:-1]).any() else slice(None)
    )
    return keys[fixup_order], order[fixup_order]


def assign_run_ids(starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return run ids in the original element order, given the run ``starts`` in the array sorted by ``order``."""
    increments = np.zeros(len(order), np.int64)
    run_ids = np.empty(len(order), np.int64)
    increments[starts[1:]] = 1
    run_ids[order] = increments.cumsum(out=increments)
    return run_ids


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative 64-bit keys and the inverse indices, like ``np.unique``."""
    keys, order = sort_keys(keys)
    starts = find_run_starts(keys)
    return keys[starts], assign_run_ids(starts, order)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice items into consecutive batches; a batch may exceed ``limit`` by less than the size of its last item."""
    return runs(sizes_to_offsets(sizes)[:-1] // limit)


def to_list_array(values, sizes) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def mix_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix one value into each unsigned 64-bit hash; the high bits are the best distributed."""
    return ((hashes ^ (hashes >> np.uint64(29))) + values) * np.uint64(
        0x9E3779B97F4A7C15
    )
