"""Accident aggregations by state. State codes are matched exactly, and null states form their own group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.numbers import finite_or_null, round_half_up
from roadrisk.functions.severity import is_severe, mean_severity
from roadrisk.operators.ranking import ranking_order, top_k


def attach_state_names(df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Add ``state_name`` by joining on the ``state`` code; null for an unknown code."""
    return df.join(state_names.select("state", "state_name"), "state", "left")


def attach_state_codes(df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Add the ``state`` code by joining on ``state_name``, accepting either the event or the map spelling."""
    name_variants = F.explode(F.array_distinct(F.array("state_name", "map_name")))
    return df.join(
        state_names.select("state", name_variants.alias("state_name")),
        "state_name",
        "left",
    )


def state_risk_ranking(accidents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` states by share of accidents with severity 3 or 4."""
    severe_count = F.count_if(is_severe(F.col("severity")))
    state_metrics = accidents.groupBy("state").agg(
        F.count("*").alias("accidents"),
        severe_count.alias("severe"),
        (severe_count / F.count("*")).alias("severe_share"),
        mean_severity(F.col("severity")).alias("avg_severity"),
    )
    return top_k(state_metrics, ranking_order("severe_share", "state"), k)


def state_stats(accidents: DataFrame) -> DataFrame:
    """Compute the accident count and mean severity, temperature and visibility per state."""
    return accidents.groupBy("state").agg(
        F.count("*").alias("accidents"),
        mean_severity(F.col("severity")).alias("avg_severity"),
        round_half_up(F.avg(finite_or_null(F.col("temperature"))), 1).alias(
            "avg_temperature"
        ),
        round_half_up(F.avg(finite_or_null(F.col("visibility"))), 1).alias(
            "avg_visibility"
        ),
    )


def state_severity_breakdown(accidents: DataFrame) -> DataFrame:
    """Count accidents for each combination of state and severity in the data."""
    return accidents.groupBy("state", "severity").agg(F.count("*").alias("accidents"))


def state_intensity(accidents: DataFrame, state_names: DataFrame) -> DataFrame:
    """Normalize each state's accident count by the maximum and derive its map shade (0.2 to 1)."""
    intensity = F.col("count") / F.max("count").over(Window.partitionBy())
    return (
        accidents.groupBy("state")
        .count()
        .join(state_names, "state", "full")
        .select(
            "state",
            "state_name",
            "map_name",
            F.coalesce("count", F.lit(0)).alias("accidents"),
            intensity.alias("intensity"),
        )
        .withColumn("shade", 0.2 + 0.8 * F.col("intensity"))
    )


def top_city_per_state(accidents: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` cities by accident count in each state."""
    city_counts = (
        accidents.where(F.col("state").isNotNull() & F.col("city").isNotNull())
        .groupBy("state", "city")
        .agg(F.count("*").alias("accidents"))
    )
    return top_k(city_counts, ranking_order("accidents", "city"), k, per=["state"])
