"""Compute all dashboard metrics in a single scan of the accident data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.clock import time_parts
from roadrisk.functions.json_fields import serialize_json
from roadrisk.functions.numbers import finite_or_null, round_half_up, total
from roadrisk.functions.severity import is_severe
from roadrisk.operators.columns import records
from roadrisk.operators.conditions import MAX_LISTED_CONDITIONS
from roadrisk.operators.date_ranges import DateWindow
from roadrisk.operators.overview import PLACE_COUNTS
from roadrisk.operators.ranking import ranking_order
from roadrisk.schemas import ROAD_FLAG_COLUMNS

# Sections with low combined cardinality share a grouping set, so each accident is aggregated
# three times instead of once per section.
_SECTION_GROUPS = (
    ("total", "severity_value", "hour", "day_of_week", "month"),
    ("weather_condition", *ROAD_FLAG_COLUMNS),
    tuple(PLACE_COUNTS),
)
_COUNT_ONLY_SECTIONS = ("city", "county")
_AVERAGED_COLUMNS = ("temperature", "visibility")


def _collect_map(condition: Column, key: Column | str, value: Column | str) -> Column:
    """Aggregate the rows matching ``condition`` into a map from ``key`` to ``value``."""
    return F.map_from_entries(F.collect_list(F.when(condition, F.struct(key, value))))


def _aggregate_by_item_and_severity(accidents: DataFrame) -> DataFrame:
    dimensions = [name for group in _SECTION_GROUPS for name in group]
    group_stats = (
        accidents.withColumns(
            {
                **time_parts(F.col("start_time")),
                **{name: finite_or_null(F.col(name)) for name in _AVERAGED_COLUMNS},
                "total": F.lit("all"),
                "severity_value": F.col("severity"),
            }
        )
        .groupingSets(
            [[*group, "severity"] for group in _SECTION_GROUPS], *dimensions, "severity"
        )
        .agg(
            (F.grouping("state") == 0).alias("by_place"),
            F.count("*").alias("accidents"),
            *(F.sum(name).alias(f"{name}_sum") for name in _AVERAGED_COLUMNS),
            *(F.count(name).alias(f"{name}_count") for name in _AVERAGED_COLUMNS),
            F.min("temperature").alias("coldest"),
            F.max("temperature").alias("warmest"),
        )
    )
    items = [
        {"section": name.removesuffix("_value"), "item": F.col(name).cast("string")}
        for name in dimensions
    ]
    # Null counts as a distinct location; other sections drop null and empty items.
    is_item = F.when(F.col("section").isin(*PLACE_COUNTS), F.col("by_place")).otherwise(
        F.col("item") != ""
    )
    sum_columns = [
        "accidents",
        *(
            f"{name}_{suffix}"
            for name in _AVERAGED_COLUMNS
            for suffix in ("sum", "count")
        ),
    ]
    return (
        group_stats.select("*", records(items))
        .where(is_item)
        .groupBy("section", "item", "severity")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.min("coldest").alias("coldest"),
            F.max("warmest").alias("warmest"),
        )
    )


def dashboard_items(accidents: DataFrame) -> DataFrame:
    """Return one row of metrics per section and item, such as ('hour', '17'), ranked within its section."""
    severity = F.col("severity")
    accident_count = F.col("accidents")
    has_severity = severity.isNotNull()
    means = {
        name: F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
        for name in _AVERAGED_COLUMNS
    }
    # Cities and counties have high cardinality and need no ranking, so each gets its own window partition.
    rank_window = Window.partitionBy(
        "section", F.when(F.col("section").isin(*_COUNT_ONLY_SECTIONS), F.col("item"))
    )
    return (
        _aggregate_by_item_and_severity(accidents)
        .groupBy("section", "item")
        .agg(
            F.sum(accident_count).alias("accidents"),
            total(F.when(is_severe(severity), accident_count)).alias("severe"),
            round_half_up(
                F.sum(severity * accident_count)
                / F.sum(F.when(has_severity, accident_count)),
                2,
            ).alias("avg_severity"),
            _collect_map(has_severity, severity, accident_count).alias("by_severity"),
            *(
                round_half_up(mean, 1).alias(f"avg_{name}")
                for name, mean in means.items()
            ),
            round_half_up(F.min("coldest"), 1).alias("min_temperature"),
            round_half_up(F.max("warmest"), 1).alias("max_temperature"),
        )
        .withColumn(
            "rank",
            F.row_number().over(
                rank_window.orderBy(*ranking_order("accidents", "item"))
            ),
        )
    )


def _in_section(name: str) -> Column:
    return (F.col("section") == name) & F.col("item").isNotNull()


def select_displayed_items(items: DataFrame) -> DataFrame:
    """Return a flat view of the :func:`dashboard_items` displayed as chart bars or cards."""
    is_hidden = F.col("section").isin(*_COUNT_ONLY_SECTIONS) | (
        _in_section("weather_condition") & (F.col("rank") > MAX_LISTED_CONDITIONS)
    )
    return items.where(F.col("item").isNotNull() & ~is_hidden).select(
        "section", "item", "accidents", "severe", "avg_severity"
    )


def dashboard_documents(items: DataFrame, date_window: DateWindow) -> DataFrame:
    """Aggregate :func:`dashboard_items` into a single row with one nested column per document.

    The two unbounded collections (``states`` and ``severity_by_weather``) are left empty, to be populated
    from :func:`dashboard_entries`.
    """
    accident_count = F.col("accidents").alias("total_accidents")

    def get_overall_metric(column: str) -> Column:
        return F.first(F.when(_in_section("total"), F.col(column)), ignorenulls=True)

    def collect_counts(section: str) -> Column:
        return _collect_map(_in_section(section), "item", "accidents")

    def collect_ranked(section: str, *fields: Column | str) -> Column:
        entries = F.collect_list(
            F.when(
                _in_section(section), F.struct("rank", F.struct(*fields).alias("entry"))
            )
        )
        return F.array_sort(entries, lambda left, right: left["rank"] - right["rank"])[
            "entry"
        ]

    date_bounds = (
        F.lit(day).cast("date").alias(name)
        for name, day in date_window._asdict().items()
    )
    summary = F.struct(
        F.coalesce(get_overall_metric("accidents"), F.lit(0)).alias("total_accidents"),
        *(
            F.count_if(F.col("section") == column).alias(name)
            for column, name in PLACE_COUNTS.items()
        ),
        F.struct(*date_bounds).alias("date_range"),
        collect_counts("severity").alias("severity_distribution"),
    )
    time = F.struct(
        *(
            collect_counts(grain).alias(f"by_{grain}")
            for grain in ("hour", "day_of_week", "month")
        )
    )
    is_weather_item = _in_section("weather_condition")
    temperature = F.struct(
        *(
            get_overall_metric(f"{name}_temperature").alias(name)
            for name in ("avg", "min", "max")
        )
    )
    weather = F.struct(
        _collect_map(
            is_weather_item & (F.col("rank") <= MAX_LISTED_CONDITIONS),
            "item",
            "accidents",
        ).alias("weather_conditions"),
        temperature.alias("temperature"),
        F.create_map().cast("map<string, string>").alias("severity_by_weather"),
    )
    flag_value = F.col("item").cast("boolean").alias("value")
    roads = F.struct(
        *(
            collect_ranked(flag, flag_value, accident_count, "avg_severity").alias(flag)
            for flag in ROAD_FLAG_COLUMNS
        )
    )
    return items.agg(
        summary.alias("summary"),
        F.array().cast("array<string>").alias("states"),
        time.alias("time"),
        weather.alias("weather"),
        roads.alias("roads"),
    )


def dashboard_entries(items: DataFrame) -> DataFrame:
    """Return one JSON ``line`` per state and per weather condition, with its ``document`` and ``position``."""
    state_entry = F.struct(
        F.col("item").alias("state"),
        F.col("accidents").alias("total_accidents"),
        "avg_severity",
        "avg_temperature",
        "avg_visibility",
        F.col("by_severity").alias("severity_breakdown"),
    )
    weather_json = serialize_json(F.create_map("item", "by_severity"))
    without_braces = F.substr(weather_json, F.lit(2), F.length(weather_json) - 2)
    return items.where(_in_section("state") | _in_section("weather_condition")).select(
        F.when(_in_section("state"), "states").otherwise("weather").alias("document"),
        F.col("rank").alias("position"),
        F.when(_in_section("state"), serialize_json(state_entry))
        .otherwise(without_braces)
        .alias("line"),
    )
