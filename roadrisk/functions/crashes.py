"""Column expressions for parsing, scoring and aggregating collision records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.clock import parse_date
from roadrisk.functions.numbers import total

# Per-casualty weights for the collision score. Pedestrians are also included in the person counts.
SCORE_WEIGHTS = {
    "number_of_persons_injured": 1.0,
    "number_of_persons_killed": 10.0,
    "number_of_pedestrians_injured": 1.5,
    "number_of_pedestrians_killed": 15.0,
}

# Lowercase placeholder values that mean "no contributing factor".
PLACEHOLDER_FACTORS = ("", "unspecified", "none", "null", "nan")


def crash_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` date before any 'T', returning null if invalid."""
    return parse_date(F.substring_index(text, "T", 1))


def crash_hour(text: Column) -> Column:
    """Parse the one- or two-digit hour (0 to 23) before any colon, returning null if invalid."""
    digits = F.substring_index(text, ":", 1)
    return F.when(digits.rlike(r"^(?:[01]?\d|2[0-3])\z"), digits.try_cast("int"))


def casualty_score() -> Column:
    """Return the weighted sum of a collision's casualty counts, treating nulls as 0."""
    return sum(
        F.coalesce(name, F.lit(0)) * weight for name, weight in SCORE_WEIGHTS.items()
    )


def casualty_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the collision count and total injuries, fatalities and casualty score."""
    return {
        "collisions": F.count("*"),
        "injured": total("number_of_persons_injured"),
        "killed": total("number_of_persons_killed"),
        "total_score": total(casualty_score()),
    }


def is_valid_factor(trimmed_factor: Column) -> Column:
    """Check that a trimmed contributing factor is not a placeholder. Null input returns null."""
    return ~F.lower(trimmed_factor).isin(*PLACEHOLDER_FACTORS)
