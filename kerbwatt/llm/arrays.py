"""NumPy utilities for vectorised operations on ragged (variable-length) rows.

Rows are stored contiguously in one flat array. ``offsets`` has one more entry than there are rows,
and row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive values evenly.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges ``start, start + step, ...`` with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return (
        np.repeat(starts - offsets[:-1] * step, sizes) + np.arange(offsets[-1]) * step
    )


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each row in ascending order, and the new row offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def pack_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, for storage or a shuffle."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = (
        values.astype(f"<u{width}")
        .ravel()
        .view(np.uint8)
        .reshape(-1, width)
        .T.tobytes()
    )
    header = np.array([width, values.size], "<i8").tobytes()
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack_ints(data: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack_ints` into a flat integer array."""
    width, size = np.frombuffer(data, "<i8", 2).tolist()
    planes = np.frombuffer(pa.decompress(data[16:], width * size, "zstd"), np.uint8)
    return (
        np.stack(planes.reshape(width, size), 1)
        .view(f"<u{width}")
        .ravel()
        .astype(np.int64)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay, projected onto ``params >= floor``."""
    params = initial_params.astype(np.float64)
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        update = (moment1 / (1 - 0.9**step)) / (
            np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9
        )
        params = np.maximum(params - rate * (1 - (step - 1) / steps) * update, floor)
    return params
