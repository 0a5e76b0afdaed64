"""SimHash fingerprints of sliding windows, and exact search by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kerbwatt.llm.arrays import sizes_to_offsets, concat_ranges
from kerbwatt.llm.tasks import block_slices

_BLOCKS, _BLOCK_BITS = 4, 16
_CANDIDATES_PER_BATCH = 1 << 18


class WindowHasher:
    """Computes the 64-bit SimHash of any window of feature hashes in constant time.

    Each bit is the majority value of that bit in the window, computed from prefix sums. The 64
    counters are packed into a few machine words. Overflow into adjacent counters is safe: the
    difference of two prefix sums is exact as long as the window's own counts fit.
    """

    def __init__(self, features: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(np.append(np.uint64(0), features).view(np.uint8))
        packed = bits.astype(self._counter, copy=False).reshape(-1, 64).view(np.uint64)
        self._totals = np.cumsum(packed, axis=0)

    def fingerprints(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Return the fingerprint of the ``window_size`` features at each start index."""
        counts = self._totals.take(starts + window_size, axis=0)
        counts -= self._totals.take(starts, axis=0)
        return np.packbits(counts.view(self._counter).ravel() > window_size // 2).view(
            np.uint64
        )


def block_variants(radius: int) -> np.ndarray:
    """Return the per-block XOR masks needed to find every match within ``radius`` bits."""
    masks = np.arange(1 << _BLOCK_BITS, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= radius // _BLOCKS]


class HammingIndex:
    """Finds every indexed fingerprint within ``radius`` bits of a query (Norouzi et al., 2012).

    Uses multi-index hashing over four blocks. By the pigeonhole principle, two fingerprints within
    the radius differ by at most ``radius // 4`` bits in some block, so each fingerprint is indexed
    under all such block variants.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        variants = block_variants(radius)
        blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
        self._tables = []
        index_dtype = np.min_scalar_type(len(fingerprints))
        for block in blocks.T:
            keys = (block[:, None] ^ variants).ravel()
            sizes = np.bincount(keys, minlength=1 << _BLOCK_BITS)
            postings = (np.argsort(keys, kind="stable") // len(variants)).astype(
                index_dtype
            )
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, match indices). Pairs are not deduplicated."""
        blocks = queries.view(np.uint16).reshape(-1, _BLOCKS)
        for block, (occupied, offsets, postings) in zip(blocks.T, self._tables):
            block = block.astype(np.intp)
            hit_indices = np.flatnonzero(occupied.take(block))
            starts = offsets.take(block[hit_indices])
            sizes = offsets[1:].take(block[hit_indices]) - starts
            fits_batch = sizes.sum() <= _CANDIDATES_PER_BATCH
            for batch in (
                [slice(None)]
                if fits_batch
                else block_slices(sizes, _CANDIDATES_PER_BATCH)
            ):
                query_indices = np.repeat(hit_indices[batch], sizes[batch])
                candidates = postings.take(concat_ranges(starts[batch], sizes[batch]))
                distances = np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints.take(candidates)
                )
                if len(matches := np.flatnonzero(distances <= self._radius)):
                    yield query_indices[matches], candidates[matches]
