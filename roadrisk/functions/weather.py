"""Normalize the weather service's units and condition names to match the accident history."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.numbers import round_half_up

INCHES_OF_MERCURY_PER_HECTOPASCAL = 0.02953
METRES_PER_MILE = 1609.34
UNLIMITED_VISIBILITY_METRES = 10_000.0
MAX_VISIBILITY_MILES = 10.0

# Maps weather service conditions to their accident history names, where the two differ.
CONDITION_NAMES = {"Clouds": "Cloudy", "Drizzle": "Light Rain", "Mist": "Fog"}

# Canonical conditions classified as adverse.
ADVERSE_CONDITIONS = ("Rain", "Snow", "Fog", "Thunderstorm", "Light Rain")


def pressure_in_inches(hectopascals: Column) -> Column:
    """Convert hectopascals to inches of mercury, rounded to two decimal places."""
    return round_half_up(hectopascals * INCHES_OF_MERCURY_PER_HECTOPASCAL, 2)


def visibility_in_miles(metres: Column) -> Column:
    """Convert metres to miles, capped at 10 and rounded to one decimal place.

    Nulls default to :data:`UNLIMITED_VISIBILITY_METRES` because the service omits visibility when it is unlimited.
    """
    miles = F.coalesce(metres, F.lit(UNLIMITED_VISIBILITY_METRES)) / METRES_PER_MILE
    return round_half_up(F.least(miles, F.lit(MAX_VISIBILITY_MILES)), 1)


def canonical_condition(condition: Column) -> Column:
    """Map a weather service condition to the canonical name used in the accident history."""
    return F.coalesce(
        *(
            F.when(condition == raw, canonical)
            for raw, canonical in CONDITION_NAMES.items()
        ),
        condition,
    )


def is_adverse_weather(condition: Column) -> Column:
    """Check whether a canonical condition is adverse. Call before :func:`refine_condition`, or heavy rain is missed."""
    return F.coalesce(condition.isin(*ADVERSE_CONDITIONS), F.lit(False))


def refine_condition(condition: Column, description: Column) -> Column:
    """Refine a canonical condition using the first keyword rule that matches the service's description."""
    has_keyword = F.lower(description).contains

    def label_precipitation(intensity: str) -> Column:
        return F.when(has_keyword("rain"), f"{intensity} Rain").when(
            has_keyword("snow"), f"{intensity} Snow"
        )

    refined = (
        F.when(has_keyword("heavy"), label_precipitation("Heavy"))
        .when(has_keyword("light"), label_precipitation("Light"))
        .when(has_keyword("overcast"), "Overcast")
        .when(has_keyword("partly") | has_keyword("scattered"), "Partly Cloudy")
    )
    return F.coalesce(refined, condition)
