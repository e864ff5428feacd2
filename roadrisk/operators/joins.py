"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.clock import MICROS_PER_SECOND

TIME_BUCKET_MICROS = 10 * MICROS_PER_SECOND


def join_results_by_key(
    df: DataFrame, results: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join results computed once per distinct key back to all rows with that key.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a
    shuffle, and ``results`` is usually already partitioned by the key. Adding the key's hash to the join
    keys forces that shuffle and lets the sort compare one number instead of several columns.
    """
    key_hash = F.xxhash64(*on)
    hashed_df, hashed_results = (
        side.withColumn("_hash", key_hash) for side in (df, results)
    )
    return hashed_df.join(hashed_results, ["_hash", *on], how).drop("_hash")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_column: str,
    slice_width: int = TIME_BUCKET_MICROS,
) -> DataFrame:
    """Add ``match`` to each left row: the latest right row with the same keys at or before its time.

    ``time_column`` must be an integer column on both sides. ``match`` is a struct of that column and the
    other non-key columns of ``right``, with ties resolved by taking the greatest struct. It is null for
    unmatched rows. Null keys and times never match.

    To avoid a many-to-many join or sorting all of a key's rows in one task, both sides are first
    deduplicated to one row per key and timestamp. Each key is then partitioned into time buckets of width
    ``slice_width``, which are forward-filled independently, each seeded with the latest right row from
    the preceding buckets.
    """
    join_keys = [*on, time_column]
    payload = F.struct(
        time_column, *(name for name in right.columns if name not in join_keys)
    )
    # Both consumers of this DataFrame need the same columns, so Spark scans and shuffles the inputs only once.
    timeline = (
        left.select(*join_keys)
        .unionByName(
            right.select(*join_keys, payload.alias("match")), allowMissingColumns=True
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max("match").alias("match"))
        .withColumn("_slice", F.floor(F.col(time_column) / slice_width))
    )
    prior_buckets_window = (
        Window.partitionBy(*on)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_seeds = (
        timeline.groupBy(*on, "_slice")
        .agg(F.max("match").alias("match"))
        .withColumn(
            "match", F.last("match", ignorenulls=True).over(prior_buckets_window)
        )
        .where(F.col("match").isNotNull())
    )
    fill_window = Window.partitionBy(*on, "_slice").orderBy(
        F.asc_nulls_first(time_column)
    )
    matches = (
        timeline.unionByName(bucket_seeds, allowMissingColumns=True)
        .withColumn(
            "match",
            F.last("match", ignorenulls=True).over(
                fill_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .where(F.col(time_column).isNotNull() & F.col("match").isNotNull())
        .drop("_slice")
    )
    return join_results_by_key(left, matches, join_keys)
