"""Aggregate accidents by weather condition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.numbers import finite_or_null, ratio_or_zero, round_half_up
from roadrisk.functions.severity import is_severe, is_valid
from roadrisk.functions.text import truncate_label
from roadrisk.operators.ranking import ranking_order, top_k
from roadrisk.schemas import SEVERITY_LEVELS

MAX_LISTED_CONDITIONS = 15
MAX_CHARTED_CONDITIONS = 8


def _condition_totals(accidents: DataFrame) -> DataFrame:
    severity = F.col("severity")
    valid_count = F.count_if(is_valid(severity))
    return (
        accidents.where(F.col("weather_condition") != "")
        .groupBy("weather_condition")
        .agg(
            F.count("*").alias("accidents"),
            *(
                F.count_if(severity == level).alias(f"severity_{level}")
                for level in SEVERITY_LEVELS
            ),
            valid_count.alias("total"),
            ratio_or_zero(F.count_if(is_severe(severity)), valid_count).alias(
                "severe_share"
            ),
        )
    )


def _top_conditions(accidents: DataFrame, k: int) -> DataFrame:
    return top_k(
        _condition_totals(accidents), ranking_order("accidents", "weather_condition"), k
    )


def severity_by_weather(accidents: DataFrame) -> DataFrame:
    """Return counts per severity level, their total and the severe (3 or 4) share for each non-empty condition."""
    return _condition_totals(accidents).drop("accidents")


def top_weather_conditions(
    accidents: DataFrame, k: int = MAX_LISTED_CONDITIONS
) -> DataFrame:
    """Return the top ``k`` conditions by accident count, with chart labels."""
    label = truncate_label(F.col("weather_condition"), longest=18, keep=16, suffix="…")
    return _top_conditions(accidents, k).select(
        "rank", "weather_condition", label.alias("label"), "accidents"
    )


def weather_highlights(
    accidents: DataFrame, k: int = MAX_CHARTED_CONDITIONS
) -> DataFrame:
    """Return the most common and the riskiest of the ``k`` most frequent conditions, or no rows if there are none."""
    riskiest_first = F.struct(-F.col("severe_share"), "weather_condition")
    return (
        _top_conditions(accidents, k)
        .agg(
            F.min_by("weather_condition", "rank").alias("common_condition"),
            (F.max("accidents") / F.sum("accidents")).alias("common_share"),
            F.min_by("weather_condition", riskiest_first).alias("riskiest_condition"),
            F.max("severe_share").alias("severe_share"),
        )
        .where(F.col("common_condition").isNotNull())
    )


def temperature_stats(accidents: DataFrame) -> DataFrame:
    """Return the count of finite temperatures and their mean, minimum and maximum, rounded to one decimal."""
    temperature = finite_or_null(F.col("temperature"))
    return accidents.agg(
        F.count(temperature).alias("readings"),
        round_half_up(F.avg(temperature), 1).alias("avg_temperature"),
        round_half_up(F.min(temperature), 1).alias("min_temperature"),
        round_half_up(F.max(temperature), 1).alias("max_temperature"),
    )
