"""Summary statistics and derived columns for the collision store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.clock import day_name
from roadrisk.functions.crashes import casualty_score, crash_date, crash_hour
from roadrisk.operators.ranking import ranking_order


def collision_stats(collisions: DataFrame) -> DataFrame:
    """Return a single row with the collision count, the count with a parseable date, and the date range."""
    return collisions.select(crash_date(F.col("crash_date")).alias("day")).agg(
        F.count("*").alias("collisions"),
        F.count("day").alias("dated"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
    )


def borough_counts(collisions: DataFrame) -> DataFrame:
    """Count collisions per non-null borough and rank by descending count."""
    return (
        collisions.where(F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(F.count("*").alias("collisions"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.orderBy(*ranking_order("collisions", "borough"))
            ),
        )
    )


def derive_times_and_scores(collisions: DataFrame) -> DataFrame:
    """Derive each collision's date, calendar fields, hour and casualty score."""
    date_col = F.col("crash_date")
    return collisions.withColumn("crash_date", crash_date(date_col)).select(
        "collision_id",
        date_col,
        F.year(date_col).alias("crash_year"),
        F.month(date_col).alias("crash_month"),
        day_name(F.dayofweek(date_col)).alias("day_name"),
        crash_hour(F.col("crash_time")).alias("crash_hour"),
        casualty_score().alias("severity_score"),
    )
