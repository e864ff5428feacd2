"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element's hash seeds a set of random points (darts) in the weight-rank plane. A dart hits a weighted set
if it lies below its element's weight. Each dart hashes to one signature position, which stores the minimum
rank. Two sets therefore match at a position with probability equal to their weighted Jaccard similarity,
and a signature of length k costs about k log k darts plus one per element.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from roadrisk.llm.arrays import mix64, parent_indices, concat_ranges

# Inverse CDF lookup table for Poisson(1), indexed by a uniform 16-bit value.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


class WeightedSets(NamedTuple):
    """``size`` sets stored as parallel arrays of each element's set index, 64-bit hash and positive weight."""

    size: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owner, self.weight, self.size).astype(float)

    def where(self, mask: np.ndarray) -> "WeightedSets":
        """Filter the elements by a boolean mask, preserving set indices."""
        if mask.all():
            return self
        return WeightedSets(
            self.size, self.owner[mask], self.element[mask], self.weight[mask]
        )


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Return the minimum dart rank per set and position. Ranks identify darts; empty sets get infinity."""
    signatures = np.full((sets.size, length), np.inf)
    total_weights = sets.totals()
    # Start with a rank limit expected to fill every position. Incomplete sets retry with double the limit.
    rank_limits = (
        length * (math.log(length) + 2) / np.where(total_weights > 0, total_weights, 1)
    )
    while len(sets.owner):
        for set_idx, dart_hashes, ranks in _generate_darts(sets, rank_limits):
            positions = ((dart_hashes & 0xFFFF) * length >> 16).view(np.int64)
            np.minimum.at(signatures.ravel(), set_idx * length + positions, ranks)
        sets = sets.where((signatures.max(axis=1) >= rank_limits)[sets.owner])
        rank_limits = 2 * rank_limits
    return signatures


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key, seeded by band index to keep bands distinct."""
    keys = np.arange(bands, dtype=np.uint64)
    for row in np.split(
        signatures.view(np.uint64), signatures.shape[1] // bands, axis=1
    ):
        keys = mix64(mix64(keys) ^ row)
    return keys.view(np.int64)


def _generate_darts(
    sets: WeightedSets, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield darts for each region starting below the weight and rank limits. Region sizes double along both axes."""
    for weight_level in count():
        active_sets = sets = sets.where(sets.weight > 2**weight_level - 1)
        if not len(sets.owner):
            return
        for rank_level in count():
            active_sets = active_sets.where(
                (rank_limits > 2**rank_level - 1)[active_sets.owner]
            )
            if not len(active_sets.owner):
                break
            yield _generate_region_darts(
                active_sets, rank_limits, weight_level, rank_level
            )


def _generate_region_darts(
    sets: WeightedSets, rank_limits: np.ndarray, weight_level: int, rank_level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and rank of each dart in a region's unit-area cells. Misses get infinite rank."""
    min_weight = 2.0**weight_level - 1
    min_rank = 2.0**rank_level - 1
    cell_width = 2.0 ** (weight_level - rank_level)
    n_columns = np.minimum(
        np.ceil((sets.weight - min_weight) / cell_width), 2**rank_level
    ).astype(np.int64)
    n_rows = np.clip(
        np.ceil((rank_limits - min_rank) * cell_width), 0, 2**weight_level
    ).astype(np.int64)[sets.owner]
    element_idx = parent_indices(n_columns * n_rows)
    column = concat_ranges(0, n_columns * n_rows)
    column, row = (
        np.divmod(column, n_rows[element_idx])
        if weight_level
        else (column, np.zeros_like(column))
    )
    cell_ids = (
        (column << weight_level | row) << 16 | weight_level << 8 | rank_level
    ).view(np.uint64)
    cell_hashes = mix64(sets.element[element_idx] + cell_ids * 0x9E3779B97F4A7C15)

    dart_counts = _POISSON[(cell_hashes >> 48).view(np.int64)]
    cell_idx = parent_indices(dart_counts)
    dart_hashes = mix64(
        cell_hashes[cell_idx] + concat_ranges(1, dart_counts).view(np.uint64)
    )
    element_idx = element_idx[cell_idx]
    weights = min_weight + cell_width * (
        column[cell_idx] + (dart_hashes >> 16 & 0xFFFF).view(np.int64) * 2.0**-16
    )
    ranks = min_rank + (
        row[cell_idx] + (dart_hashes >> 32).view(np.int64) * 2.0**-32
    ) * (1 / cell_width)
    ranks[weights >= sets.weight[element_idx]] = np.inf
    return sets.owner[element_idx], dart_hashes, ranks
