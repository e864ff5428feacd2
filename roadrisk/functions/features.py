"""Definitions of the 21 severity model features, shared by training and all scoring paths."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.schemas import (
    COORDINATE_COLUMNS,
    WEATHER_READING_COLUMNS,
    ROAD_FLAG_COLUMNS,
)

# Categorical features and the defaults used to impute nulls.
CATEGORY_DEFAULTS = {"weather_condition": "Unknown", "sunrise_sunset": "Day"}

# Input columns required to score an accident.
MODEL_INPUTS = (
    *COORDINATE_COLUMNS,
    "hour",
    "day_of_week",
    "month",
    *WEATHER_READING_COLUMNS,
    *ROAD_FLAG_COLUMNS,
    *CATEGORY_DEFAULTS,
)

# Listed in feature vector order.
NUMERIC_FEATURES = (
    *COORDINATE_COLUMNS,
    "hour",
    "day_of_week",
    "is_rush_hour",
    "is_weekend",
    "time_of_day",
    "month",
    "season",
    *WEATHER_READING_COLUMNS,
    *ROAD_FLAG_COLUMNS,
    "temp_humidity",
    "wind_visibility",
)
FEATURES = (*NUMERIC_FEATURES, *CATEGORY_DEFAULTS)

# Inclusive ranges: the two rush hours; morning, afternoon and evening; spring, summer and autumn.
_RUSH_HOURS = ((7, 9), (16, 19))
_PARTS_OF_DAY = ((6, 11), (12, 16), (17, 21))
_SEASONS = ((3, 5), (6, 8), (9, 11))


def _bucketize(
    value: Column, ranges: tuple[tuple[int, int], ...], default: float
) -> Column:
    bucket_exprs = (
        F.when(value.between(*bounds), float(bucket))
        for bucket, bounds in enumerate(ranges, 1)
    )
    return F.coalesce(*bucket_exprs, F.lit(default))


def flag_to_double(flag: Column) -> Column:
    """Return 1 for true or a non-zero number, and 0 for false, zero or null."""
    return F.when(flag.cast("boolean"), 1.0).otherwise(0.0)


def is_rush_hour(hour: Column) -> Column:
    """Return 1 for hours 7 to 9 and 16 to 19, otherwise 0."""
    return flag_to_double(_bucketize(hour, _RUSH_HOURS, 0.0))


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 for Sunday (day 1) and Saturday (day 7), otherwise 0."""
    return flag_to_double(day_of_week.isin(1, 7))


def time_of_day(hour: Column) -> Column:
    """Encode the hour as 1 (morning), 2 (afternoon), 3 (evening) or 4 (night)."""
    return _bucketize(hour, _PARTS_OF_DAY, 4.0)


def season(month: Column) -> Column:
    """Encode the month as 1 (spring), 2 (summer), 3 (autumn) or 4 (winter)."""
    return _bucketize(month, _SEASONS, 4.0)


def feature_columns(overrides: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """Build the ordered feature expressions from :data:`MODEL_INPUTS`, applying any input ``overrides``."""
    columns = {name: F.col(name) for name in MODEL_INPUTS} | dict(overrides or {})
    columns |= {
        "is_rush_hour": is_rush_hour(columns["hour"]),
        "is_weekend": is_weekend(columns["day_of_week"]),
        "time_of_day": time_of_day(columns["hour"]),
        "season": season(columns["month"]),
        "temp_humidity": columns["temperature"] * columns["humidity"] / 100,
        "wind_visibility": F.try_divide(
            columns["wind_speed"], columns["visibility"] + 0.1
        ),
        **{flag: flag_to_double(columns[flag]) for flag in ROAD_FLAG_COLUMNS},
    }
    return {
        name: (
            columns[name] if name in CATEGORY_DEFAULTS else columns[name].cast("double")
        )
        for name in FEATURES
    }


def legacy_serving_features(served_at: Column) -> dict[str, Column]:
    """Compute five features as the legacy scoring services do. Used only to measure training-serving skew."""
    month = F.month(served_at)
    return {
        "time_of_day": F.when(F.col("sunrise_sunset") == "Day", 0.0).otherwise(1.0),
        "month": month.cast("double"),
        "season": _bucketize(month, _SEASONS, 0.0),
        "temp_humidity": F.col("temperature") * F.col("humidity"),
        "wind_visibility": F.col("wind_speed") * F.col("visibility"),
    }
