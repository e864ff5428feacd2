"""Class weights that correct for imbalance between severity levels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.operators.columns import records
from roadrisk.schemas import SEVERITY_LEVELS


def class_weights(valid_df: DataFrame) -> DataFrame:
    """Compute each class's accident count and weight, ``total count / (classes present * class count)``."""
    global_window = Window.partitionBy()
    return (
        valid_df.groupBy("severity", "label")
        .agg(F.count("*").alias("accidents"))
        .withColumn(
            "weight",
            F.sum("accidents").over(global_window)
            / (F.count("*").over(global_window) * F.col("accidents")),
        )
    )


def severity_level_indicators() -> list[Column]:
    """Return one boolean indicator column per severity level, in level order."""
    return [F.col("severity") == level for level in SEVERITY_LEVELS]


@dataclass(frozen=True)
class ClassBalance:
    """Row counts per severity level. Weights are derived as literals, so applying them needs no join."""

    rows: Mapping[int, int]

    @classmethod
    def of(cls, valid_df: DataFrame) -> "ClassBalance":
        """Count rows per severity level in a single pass."""
        return cls.from_counts(
            valid_df.agg(*map(F.count_if, severity_level_indicators())).first()
        )

    @classmethod
    def from_counts(cls, counts: Sequence[int]) -> "ClassBalance":
        """Create an instance from row counts in the order of :func:`severity_level_indicators`."""
        return cls(
            {level: count for level, count in zip(SEVERITY_LEVELS, counts) if count}
        )

    @property
    def total(self) -> int:
        """The total row count across all levels."""
        return sum(self.rows.values())

    def class_weight(self) -> Column:
        """Return the weight column for multiclass training."""
        weights = (
            F.when(F.col("severity") == level, self.total / (len(self.rows) * count))
            for level, count in self.rows.items()
        )
        return F.coalesce(*weights, F.lit(None).cast("double"))

    def against_the_rest(self, level: int) -> dict[str, Column]:
        """Return the one-vs-rest ``binary_label`` and ``binary_weight`` columns for ``level``.

        Positives and negatives get equal total weight. Falls back to the class weight if either group is empty.
        """
        positive_count = self.rows.get(level, 0)
        negative_count = self.total - positive_count
        is_positive = F.col("severity") == level
        if positive_count and negative_count:
            weight = F.when(is_positive, self.total / (2 * positive_count)).otherwise(
                self.total / (2 * negative_count)
            )
        else:
            weight = self.class_weight()
        return {"binary_label": is_positive.cast("double"), "binary_weight": weight}


def one_vs_rest_labels(valid_df: DataFrame) -> DataFrame:
    """Return four rows per accident, with its one-vs-rest label and weights for each class."""
    balance = ClassBalance.of(valid_df)
    class_rows = [
        {"class_index": level - 1, **balance.against_the_rest(level)}
        for level in SEVERITY_LEVELS
    ]
    return valid_df.select(
        "accident_id", balance.class_weight().alias("class_weight"), records(class_rows)
    ).select(
        "accident_id", "class_index", "binary_label", "class_weight", "binary_weight"
    )
