"""Column expressions for severity names, alert levels and predictions from class scores."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.numbers import round_half_up
from roadrisk.schemas import SEVERITY_LEVELS, SEVERITY_NAMES


def is_valid(severity: Column) -> Column:
    """Check whether the severity is one of the four levels."""
    return severity.between(SEVERITY_LEVELS[0], SEVERITY_LEVELS[-1])


def is_severe(severity: Column) -> Column:
    """Check whether the severity is 3 or 4."""
    return severity.isin(3, 4)


def severity_name(severity: Column) -> Column:
    """Return the name of a severity level, or null for values outside 1 to 4."""
    return F.when(
        is_valid(severity), F.get(F.lit(list(SEVERITY_NAMES.values())), severity - 1)
    )


def alert_level(severity: Column) -> Column:
    """Return 'WARNING' for level 3, 'CRITICAL' for level 4, otherwise null."""
    return F.when(severity == 3, "WARNING").when(severity == 4, "CRITICAL")


def mean_severity(severity: Column) -> Column:
    """Average the non-null severities and round to two decimal places."""
    return round_half_up(F.avg(severity), 2)


def normalize_scores(scores: Sequence[Column]) -> list[Column]:
    """Normalize class scores to probabilities, falling back to a uniform distribution if they sum to 0."""
    score_sum = reduce(add, scores)
    return [
        F.when(score_sum == 0, 1 / len(scores)).otherwise(
            F.try_divide(score, score_sum)
        )
        for score in scores
    ]


def most_likely_severity(scores: Column) -> Column:
    """Return the level with the highest score in the ``scores`` array, breaking ties by lowest level."""
    return F.array_position(scores, F.array_max(scores)).cast("int")
