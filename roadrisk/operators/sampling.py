"""Deterministic sampling, train/test splits and cross-validation folds.

Rows are assigned by hashing their key. Unlike ``sample`` and ``randomSplit``, the assignment is stable
under repartitioning, task retries and the addition of other rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2


def _uniform_hash(key: str, salt: str, seed: int) -> Column:
    """Hash ``key`` uniformly to [0, 1). Different salts give independent values, so sampling does not bias splits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), key), 11) / 2.0**53


def in_sample(fraction: float, seed: int = SEED, key: str = "accident_id") -> Column:
    """Return a predicate that is true for each row with probability ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The sample fraction must be above 0 and at most 1, not {fraction}"
        )
    return (
        F.lit(True) if fraction == 1 else _uniform_hash(key, "sample", seed) < fraction
    )


def sample_rows(
    df: DataFrame, fraction: float, seed: int = SEED, key: str = "accident_id"
) -> DataFrame:
    """Sample each row with probability ``fraction``."""
    return df.where(in_sample(fraction, seed, key))


def train_test_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: str = "accident_id",
) -> DataFrame:
    """Add a ``split`` column: 'test' with probability ``test_fraction``, otherwise 'train'."""
    return df.withColumn(
        "split",
        F.when(_uniform_hash(key, "split", seed) < test_fraction, "test").otherwise(
            "train"
        ),
    )


def assign_fold(num_folds: int, seed: int = SEED, key: str = "accident_id") -> Column:
    """Return a cross-validation fold index from 0 to ``num_folds - 1``."""
    return F.floor(_uniform_hash(key, "fold", seed) * num_folds).cast("int")
