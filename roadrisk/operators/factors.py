"""Aggregations and rankings of collision contributing factors.

A collision lists a contributing factor for each of up to five vehicles. Each valid entry is one
*instance* and is attributed all of the collision's casualties, so a factor listed twice counts twice.
Case and spelling variants are not normalized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.crashes import (
    casualty_score,
    crash_date,
    crash_hour,
    is_valid_factor,
)
from roadrisk.functions.numbers import percent, round_half_up, total
from roadrisk.functions.text import truncate_label, strip
from roadrisk.operators.ranking import ranking_order, top_k
from roadrisk.schemas import FACTOR_COLUMNS

# Weight of a death relative to an injury in the impact ranking.
DEATH_WEIGHT = 10


def _explode_vehicle_factors(collisions: DataFrame) -> DataFrame:
    """Explode each collision into five rows, one per vehicle slot, with the trimmed value in ``factor``."""
    collision_columns = {
        "severity_score": casualty_score(),
        "injured": F.col("number_of_persons_injured"),
        "killed": F.col("number_of_persons_killed"),
        "borough": F.col("borough"),
        "crash_year": F.year(crash_date(F.col("crash_date"))),
        "crash_hour": crash_hour(F.col("crash_time")),
    }
    exploded_factors = F.posexplode(
        F.array(*(strip(F.col(name)) for name in FACTOR_COLUMNS))
    )
    return (
        collisions.withColumns(collision_columns)
        .select("*", exploded_factors.alias("slot", "factor"))
        .select(
            "collision_id",
            (F.col("slot") + 1).alias("vehicle"),
            "factor",
            *collision_columns
        )
    )


def unpivot_factors(collisions: DataFrame) -> DataFrame:
    """Unpivot the factor columns into one row per valid factor instance."""
    return _explode_vehicle_factors(collisions).where(is_valid_factor(F.col("factor")))


def factor_totals(collisions: DataFrame) -> DataFrame:
    """Aggregate totals per factor, so the overview and all rankings can be derived from a single scan.

    Slots without a valid factor are grouped under a null factor. The ``first_`` columns include only the
    first vehicle slot, so summing them over all rows counts each collision exactly once.
    """
    factor = F.col("factor")
    is_first_vehicle = F.col("vehicle") == 1
    return (
        _explode_vehicle_factors(collisions)
        .groupBy(F.when(is_valid_factor(factor), factor).alias("factor"))
        .agg(
            F.count("*").alias("instances"),
            F.sum("severity_score").alias("total_score"),
            total("injured").alias("injured"),
            total("killed").alias("killed"),
            F.count_if(is_first_vehicle).alias("first_slots"),
            total(F.when(is_first_vehicle, F.col("injured"))).alias("first_injured"),
            total(F.when(is_first_vehicle, F.col("killed"))).alias("first_killed"),
        )
    )


def _count_valid_instances() -> Column:
    return total(F.when(F.col("factor").isNotNull(), F.col("instances")))


def _top_factors(totals: DataFrame, metric: str, k: int) -> DataFrame:
    # Ranking the null factor last, instead of filtering it out first, lets Spark reuse the aggregation
    # across other consumers of the same totals.
    order_by = [F.col("factor").isNull(), *ranking_order(metric, "factor")]
    return top_k(totals, order_by, k).where(F.col("factor").isNotNull())


def _label(width: int) -> Column:
    return truncate_label(
        F.col("factor"), longest=width, keep=width, suffix="..."
    ).alias("label")


def collision_overview(totals: DataFrame) -> DataFrame:
    """Return one row of collision, instance, factor and casualty counts, with per-collision averages."""
    collision_count = total("first_slots")
    injured_count = total("first_injured")
    return totals.agg(
        collision_count.alias("collisions"),
        _count_valid_instances().alias("instances"),
        F.count("factor").alias("distinct_factors"),
        injured_count.alias("injured"),
        total("first_killed").alias("killed"),
        round_half_up(F.try_divide(_count_valid_instances(), collision_count), 2).alias(
            "factors_per_collision"
        ),
        round_half_up(F.try_divide(injured_count, collision_count), 2).alias(
            "injured_per_collision"
        ),
    )


def rank_by_frequency(totals: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent factors and their percentage of all instances."""
    percentage = percent(F.col("instances"), F.col("all_instances")).alias("percent")
    return (
        _top_factors(totals, "instances", k)
        .withColumn("all_instances", totals.agg(_count_valid_instances()).scalar())
        .select("rank", "factor", _label(40), "instances", percentage)
    )


def rank_by_total_score(totals: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` factors by total casualty score."""
    avg_score = round_half_up(F.col("total_score") / F.col("instances"), 2).alias(
        "avg_score"
    )
    ranking = _top_factors(totals, "total_score", k)
    return ranking.select(
        "rank", "factor", "total_score", avg_score, "instances", "injured", "killed"
    )


def rank_by_mean_score(totals: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` factors by mean casualty score, with no minimum instance count."""
    avg_scores = totals.select(
        "factor",
        (F.col("total_score") / F.col("instances")).alias("avg_score"),
        "instances",
    )
    return _top_factors(avg_scores, "avg_score", k)


def rank_by_injured(totals: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` factors by number of people injured."""
    return _top_factors(totals, "injured", k).select(
        "rank", "factor", _label(20), "injured", "killed"
    )


def rank_by_impact(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` factors by ``impact``, defined as ``injured + DEATH_WEIGHT * killed``."""
    impact = (F.col("injured") + DEATH_WEIGHT * F.col("killed")).alias("impact")
    return _top_factors(
        totals.select("factor", "injured", "killed", impact), "impact", k
    )


def top_factors_by(instances: DataFrame, dimension: str, k: int) -> DataFrame:
    """Count instances of the overall top ``k`` factors by ``dimension``, zero-filling missing combinations.

    Instances with a null ``dimension`` only affect which factors are selected. The selection and the
    breakdown share one aggregation.
    """
    counts = instances.groupBy(dimension, "factor").count()
    top_factors = (
        counts.groupBy("factor")
        .agg(F.sum("count").alias("instances"))
        .orderBy(*ranking_order("instances", "factor"))
        .limit(k)
        .agg(F.sort_array(F.collect_list("factor")))
    )
    top_factor_entry = F.when(
        F.array_contains("leaders", F.col("factor")), F.struct("factor", "count")
    )
    instance_count = F.coalesce(F.try_element_at("counts", F.col("factor")), F.lit(0))
    return (
        counts.withColumn("leaders", top_factors.scalar())
        .groupBy(dimension, "leaders")
        .agg(F.map_from_entries(F.collect_list(top_factor_entry)).alias("counts"))
        .select(
            "*",
            F.explode(F.when(F.col(dimension).isNotNull(), F.col("leaders"))).alias(
                "factor"
            ),
        )
        .select(dimension, "factor", instance_count.alias("instances"))
    )


def multi_factor_histogram(collisions: DataFrame) -> DataFrame:
    """Count the collisions with two, three, four and five factor instances."""
    factor_count = sum(
        F.when(is_valid_factor(strip(F.col(name))), 1).otherwise(0)
        for name in FACTOR_COLUMNS
    )
    return (
        collisions.groupBy(factor_count.alias("factor_count"))
        .agg(F.count("*").alias("collisions"))
        .where(F.col("factor_count") > 1)
    )
