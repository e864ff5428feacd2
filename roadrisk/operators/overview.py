"""Accident totals and breakdowns by severity, time and road feature.

Like the other dashboard operators, these aggregate all input rows; filter the input first with
:mod:`roadrisk.operators.date_ranges`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.clock import day_name, month_label, time_parts
from roadrisk.functions.numbers import percent, total
from roadrisk.functions.severity import is_severe, mean_severity, severity_name
from roadrisk.operators.columns import records
from roadrisk.operators.date_ranges import (
    PRESET_MONTHS,
    filter_date_range,
    trailing_window,
)
from roadrisk.schemas import ROAD_FLAG_COLUMNS

# Maps each location column to the name of its distinct count column.
PLACE_COUNTS = {"state": "states", "city": "cities", "county": "counties"}

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _count_high_severity() -> Column:
    return F.count_if(F.col("severity") >= 3).alias("high")


def summarize_accidents(accidents: DataFrame) -> DataFrame:
    """Return one row with the accident count, distinct location counts, date range and high-severity share.

    Null counts as a distinct location.
    """
    location_stats = accidents.groupBy(*PLACE_COUNTS).agg(
        F.count("*").alias("rows"),
        _count_high_severity(),
        F.min("start_time").alias("first"),
        F.max("start_time").alias("last"),
    )
    return location_stats.agg(
        total("rows").alias("accidents"),
        *(
            F.count_distinct(F.struct(column)).alias(name)
            for column, name in PLACE_COUNTS.items()
        ),
        F.min("first").cast("date").alias("start_date"),
        F.max("last").cast("date").alias("end_date"),
        F.try_divide(F.sum("high"), F.sum("rows")).alias("high_severity_share"),
    )


def monthly_summary(accidents: DataFrame) -> DataFrame:
    """Count accidents per calendar month, estimating distinct locations with fixed-size HyperLogLog sketches."""

    def estimate_distinct(column: str) -> Column:
        # Hash the values first, because HLL sketches ignore nulls and empty strings.
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(column), _HLL_LG_CONFIG_K)
        )

    return accidents.groupBy(
        F.trunc(F.col("start_time").cast("date"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("accidents"),
        *(
            estimate_distinct(column).alias(name)
            for column, name in PLACE_COUNTS.items()
        ),
    )


def severity_distribution(accidents: DataFrame) -> DataFrame:
    """Return the count and percentage of accidents for each observed severity value."""
    counts = accidents.groupBy("severity").agg(F.count("*").alias("accidents"))
    return counts.select(
        "severity",
        severity_name(F.col("severity")).alias("severity_name"),
        "accidents",
        percent(
            F.col("accidents"), F.sum("accidents").over(Window.partitionBy())
        ).alias("percent"),
    )


def time_profile(accidents: DataFrame) -> DataFrame:
    """Count accidents by hour, by day of week and by month, with chart labels."""
    parts = time_parts(F.col("start_time"))
    labels = {
        "hour": F.concat(F.col("hour").cast("string"), F.lit(":00")),
        "day_of_week": F.substring(day_name(F.col("day_of_week")), 1, 3),
        "month": month_label(F.col("month")),
    }
    grains = [
        {"grain": grain, "bucket": F.col(grain), "label": labels[grain]}
        for grain in parts
    ]
    return (
        accidents.groupBy(*(part.alias(grain) for grain, part in parts.items()))
        .count()
        .select(records(grains), "count")
        .groupBy("grain", "bucket", "label")
        .agg(F.sum("count").alias("accidents"))
    )


def window_highlights(
    accidents: DataFrame, window_months: Sequence[int] = PRESET_MONTHS
) -> DataFrame:
    """Return the high-severity share, peak hour and riskiest state per trailing window in ``window_months``."""
    widest_window = trailing_window(accidents, max(window_months))
    window_start = F.add_months(F.lit(widest_window.end).cast("date"), -F.col("months"))
    group_stats = (
        filter_date_range(accidents, *widest_window)
        .withColumn("months", F.explode(F.lit(list(window_months))))
        .where(F.col("start_time").cast("date") >= window_start)
        .withColumn("hour", F.hour("start_time"))
        .groupingSets(
            [["months", "hour"], ["months", "state"]], "months", "hour", "state"
        )
        .agg(
            F.count("*").alias("rows"),
            _count_high_severity(),
            F.count_if(is_severe(F.col("severity"))).alias("severe"),
            mean_severity(F.col("severity")).alias("avg_severity"),
        )
    )
    row_count = F.col("rows")
    is_hour_group = F.col("hour").isNotNull()
    window_total = F.sum(F.when(is_hour_group, row_count))
    hour_sort_key = F.when(is_hour_group, F.struct(-row_count, "hour"))
    state_sort_key = F.when(
        ~is_hour_group,
        F.struct(-F.col("severe") / row_count, F.col("state").isNull(), "state"),
    )
    return group_stats.groupBy("months").agg(
        window_total.alias("accidents"),
        (F.sum(F.when(is_hour_group, F.col("high"))) / window_total).alias(
            "high_severity_share"
        ),
        F.min_by("hour", hour_sort_key).alias("peak_hour"),
        F.min_by("state", state_sort_key).alias("riskiest_state"),
        F.min_by("avg_severity", state_sort_key).alias("state_avg_severity"),
    )


def road_feature_impact(accidents: DataFrame) -> DataFrame:
    """Compare accidents with and without each road feature. Null flags are excluded from both groups."""

    def build_metrics(feature: str) -> dict[str, object]:
        flag, severity = F.col(feature), F.col("severity")
        return {
            "feature": feature,
            "accidents_with": F.count_if(flag),
            "accidents_without": F.count_if(~flag),
            "share_with": F.try_divide(F.count_if(flag), F.count(flag)),
            "avg_severity_with": mean_severity(F.when(flag, severity)),
            "avg_severity_without": mean_severity(F.when(~flag, severity)),
        }

    return accidents.agg(
        records([build_metrics(feature) for feature in ROAD_FLAG_COLUMNS])
    )


def road_feature_stats(accidents: DataFrame) -> DataFrame:
    """Return the accident count and mean severity for each road feature and observed flag value."""
    flag_metrics = [
        {
            "present": is_present,
            "accidents": F.col(f"accidents_{suffix}"),
            "avg_severity": F.col(f"avg_severity_{suffix}"),
        }
        for is_present, suffix in ((True, "with"), (False, "without"))
    ]
    return (
        road_feature_impact(accidents)
        .select("feature", records(flag_metrics))
        .where(F.col("accidents") > 0)
    )
