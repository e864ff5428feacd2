"""Date range filters shared by all dashboard views."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.numbers import total
from roadrisk.operators.columns import records

PRESET_MONTHS = (1, 3, 6)

# Partition column of the loaded accident tables.
YEAR_COLUMN = "start_year"

DateLike = date | str | None


class DateWindow(NamedTuple):
    """An inclusive date range. ``None`` leaves that side unbounded."""

    start: DateLike = None
    end: DateLike = None


def filter_date_range(
    accidents: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Keep accidents that started within the inclusive date range. An omitted bound leaves that side unbounded.

    The timestamp column is compared directly with literals, so predicate pushdown can skip files and row groups.
    """
    start_date = F.lit(start).cast("date")
    end_date = F.lit(end).cast("date")
    has_year_column = YEAR_COLUMN in accidents.columns
    predicate = F.col("start_time").isNotNull()
    if start is not None:
        predicate &= F.col("start_time") >= start_date.cast("timestamp_ntz")
        if has_year_column:
            predicate &= F.col(YEAR_COLUMN) >= F.year(start_date)
    if end is not None:
        predicate &= F.col("start_time") < F.date_add(end_date, 1).cast("timestamp_ntz")
        if has_year_column:
            predicate &= F.col(YEAR_COLUMN) <= F.year(end_date)
    return accidents.where(predicate)


def date_range(accidents: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest start dates."""
    return accidents.agg(
        F.min("start_time").cast("date").alias("start_date"),
        F.max("start_time").cast("date").alias("end_date"),
    )


def trailing_window(accidents: DataFrame, months: int) -> DateWindow:
    """Return the window from ``months`` calendar months before the latest start date through that date."""
    latest_date = F.col("end_date")
    bounds_df = date_range(accidents).select(
        F.add_months(latest_date, -months).cast("string"), latest_date.cast("string")
    )
    return DateWindow(*bounds_df.first())


def filter_trailing_months(accidents: DataFrame, months: int = 6) -> DataFrame:
    """Keep accidents from the last ``months`` months of data."""
    return filter_date_range(accidents, *trailing_window(accidents, months))


def date_presets(accidents: DataFrame) -> DataFrame:
    """Return the bounds and accident count for the full date range and for each preset window."""
    day = F.col("day")
    daily_counts_df = (
        filter_date_range(accidents)
        .groupBy(F.col("start_time").cast("date").alias("day"))
        .count()
        .withColumn("latest", F.max(day).over(Window.partitionBy()))
    )
    presets = [{"preset": "all", "start_date": F.min(day), "accidents": total("count")}]
    for months in PRESET_MONTHS:
        count_in_window = F.when(day >= F.add_months("latest", -months), F.col("count"))
        start = F.add_months(F.max(day), -months)
        presets.append(
            {
                "preset": f"{months}m",
                "start_date": start,
                "accidents": total(count_in_window),
            }
        )
    return daily_counts_df.agg(records(presets), F.max(day).alias("end_date")).select(
        "preset", "start_date", "end_date", "accidents"
    )
