"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and their LSH bands."""

from __future__ import annotations

import math

import numpy as np

from kerbwatt.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_row_indices

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 40


def minhash_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values for each set of 64-bit elements.

    Two sketches match in a bin with probability equal to the Jaccard similarity of their sets, and
    the number of matches obeys Chernoff bounds, as for independent MinHash values. Each round
    hashes every element to a bin and a value; a bin keeps the minimum value from its earliest
    round. After ``n_bins`` rounds, all elements are assigned to each bin in turn, so even a
    single-element set fills every bin. Sets with full sketches are skipped in later rounds; large
    sets need only one round.
    """
    sketches = np.full((len(offsets) - 1, n_bins), _EMPTY_BIN)
    row_indices = offsets_to_row_indices(offsets)
    for round_idx in range(2 * n_bins):
        if not len(elements):
            break
        hashes = mix64(elements + (round_idx + 1) * GOLDEN_GAMMA % 2**64)
        bins = ((hashes >> _VALUE_BITS) * n_bins >> (64 - _VALUE_BITS)).view(np.int64)
        flat_indices = row_indices * n_bins + (
            bins if round_idx < n_bins else round_idx - n_bins
        )
        values = hashes & (2**_VALUE_BITS - 1) | round_idx << _VALUE_BITS
        np.minimum.at(sketches.reshape(-1), flat_indices, values)
        # Later rounds cannot change a full sketch, so prune at exponentially growing intervals.
        if round_idx & (round_idx + 1) == 0:
            is_incomplete = (sketches == _EMPTY_BIN).any(axis=1)[row_indices]
            elements = elements[is_incomplete]
            row_indices = row_indices[is_incomplete]
    return sketches


def bands_needed(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the band count that limits false negatives at ``similarity`` to ``miss_rate``."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows_per_band)))


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of ``rows_per_band`` sketch values to a signed 64-bit key."""
    keys = np.arange(sketches.shape[1] // rows_per_band, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys * GOLDEN_GAMMA + sketches[:, row::rows_per_band])
    return keys.view(np.int64)
