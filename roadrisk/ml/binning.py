"""Discretize features into bins using the split thresholds that MLlib's trees choose for the same data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

# Thresholds are quantiles of a sample of about this many rows. Binning and training still use all rows.
_SAMPLE_ROWS = 10_000


def find_thresholds(
    df: DataFrame,
    feature_cols: list[str],
    weight_cols: list[str],
    weight_totals: np.ndarray,
    row_count: int,
    max_bins: int,
    seed: int,
) -> list[list[np.ndarray]]:
    """Return the split thresholds, indexed by weight column and then by feature.

    ``weight_totals`` holds the sum of each weight column over all ``row_count`` rows.
    """
    spark, max_bins = df.sparkSession, min(max_bins, row_count)
    fraction = min(max(max_bins * max_bins, _SAMPLE_ROWS) / row_count, 1.0)
    if fraction < 1:
        # Only the JVM sampler selects the same rows as MLlib for this seed.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    sample = df.toArrow()
    return [
        [
            _weighted_quantile_thresholds(
                sample[name].to_numpy(),
                sample[weight_col].to_numpy(),
                fraction * total,
                max_bins,
            )
            for name in feature_cols
        ]
        for weight_col, total in zip(weight_cols, weight_totals, strict=True)
    ]


def _weighted_quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split the values into bins of roughly equal weight.

    The weight of the value zero is inferred as ``expected_weight`` minus the total weight of the nonzero values.
    """
    distinct, inverse = np.unique(values[values != 0], return_inverse=True)
    mass = np.bincount(inverse, weights[values != 0])
    if expected_weight - mass.sum() > np.finfo(float).eps * len(inverse) * 100:
        zero_index = distinct.searchsorted(0)
        distinct = np.insert(distinct, zero_index, 0)
        mass = np.insert(mass, zero_index, expected_weight - mass.sum())
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    thresholds = []
    target = expected_weight / max_bins
    cumulative_mass = mass.cumsum().tolist()
    for midpoint, current_mass, next_mass in zip(
        midpoints, cumulative_mass, cumulative_mass[1:]
    ):
        if abs(current_mass - target) < abs(next_mass - target):
            thresholds.append(midpoint)
            target += expected_weight / max_bins
    return np.array(thresholds)


class Bins:
    """Bins shared by several models, built from the union of their thresholds. Each category gets its own bin.

    A model's histogram has one cell for each of its own, coarser bins. ``cells[model][feature]`` maps a shared
    bin index to its histogram cell.
    """

    def __init__(
        self, thresholds: list[list[np.ndarray]], category_counts: Sequence[int]
    ):
        self.thresholds = thresholds
        self.cuts = [
            np.unique(np.concatenate(feature_thresholds))
            for feature_thresholds in zip(*thresholds)
        ]
        bin_counts = [
            1 + max(map(len, feature_thresholds))
            for feature_thresholds in zip(*thresholds)
        ]
        self.bounds = np.cumsum([0, *bin_counts, *category_counts])
        self.features = len(self.bounds) - 1
        # Start offset of each feature in the feature vector, followed by the vector's length.
        self.slots = np.cumsum(
            [0, *[1] * len(bin_counts), *(count - 1 for count in category_counts)]
        ).tolist()
        self.dtype = np.min_scalar_type(max([*map(len, self.cuts), *category_counts]))
        self.cells = []
        for model_thresholds in thresholds:
            numeric_cells = (
                model_cuts.searchsorted(np.append(cuts, np.inf))
                for model_cuts, cuts in zip(model_thresholds, self.cuts)
            )
            relative_cells = [*numeric_cells, *map(np.arange, category_counts)]
            self.cells.append(
                [start + cells for start, cells in zip(self.bounds, relative_cells)]
            )

    def of(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of bin indices per column. Expects numeric columns first, then category codes."""
        numeric_bins = (
            cuts.searchsorted(values) for cuts, values in zip(self.cuts, columns)
        )
        return np.array([*numeric_bins, *columns[len(self.cuts) :]], self.dtype)
