"""A count-min sketch that distinguishes keys seen at most once from possible duplicates."""

import numpy as np

# An odd multiplier for the multiply-shift hash of each row.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


class CountMinSketch:
    """Three rows of at least ``width`` counters that saturate at 2. Never underestimates the capped true count."""

    def __init__(self, width: int):
        self._bits = max(width - 1, 1).bit_length()
        self.counters = np.zeros((len(_MULTIPLIERS), 1 << self._bits), np.uint8)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in a sparse sketch, given as keys and their counts."""
        for row, multiplier in zip(self.counters, _MULTIPLIERS):
            totals = row.astype(np.uint32)
            np.add.at(
                totals,
                self._cells(keys, multiplier),
                np.minimum(counts, 2).astype(np.uint32),
            )
            row[:] = np.minimum(totals, 2, out=totals)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the minimum of its counters: 0, 1, or 2 for two or more."""
        rows = zip(self.counters, _MULTIPLIERS)
        return np.minimum.reduce(
            [row[self._cells(keys, multiplier)] for row, multiplier in rows]
        )

    def _cells(self, keys: np.ndarray, multiplier: int) -> np.ndarray:
        return (keys.astype(np.uint64) * multiplier >> 64 - self._bits).view(np.int64)
