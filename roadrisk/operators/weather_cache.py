"""Determine which incidents trigger a weather API call when responses are cached per grid cell with a TTL.

The calls in a cell form a chain: each is triggered by the first report after the previous response expires.
A chain cannot be partitioned at fixed times because each call depends on all earlier ones. It can be split
at inactivity gaps, though: a report with no other in the preceding TTL is always a cache miss. Starting
from all such reports in parallel, pointer doubling finds the rest of each chain. No step collects a whole
cell into one task, even when the data is skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.clock import MICROS_PER_SECOND, epoch_micros
from roadrisk.functions.numbers import is_finite
from roadrisk.operators.joins import asof_join
from roadrisk.operators.weather import FRESH_NEARBY, WEATHER_TTL_SECONDS
from roadrisk.workspace import materialize

_CELL_KEYS = ["cell_lat", "cell_lon"]
_INSTANT_KEYS = [*_CELL_KEYS, "time"]


def _period_start(ttl_micros: int) -> Column:
    """Return the start of the TTL-length tumbling window (period) that contains ``time``."""
    return F.col("time") - F.pmod("time", F.lit(ttl_micros))


def _summarize_periods(instants: DataFrame, ttl_micros: int) -> DataFrame:
    """Return each period's first timestamp as ``time``, and whether it ``follows`` another within the TTL."""
    period_bounds = instants.groupBy(
        *_CELL_KEYS, _period_start(ttl_micros).alias("period")
    ).agg(F.min("time").alias("time"), F.max("time").alias("last"))
    previous_periods = period_bounds.select(
        *_CELL_KEYS,
        (F.col("period") + ttl_micros).alias("period"),
        F.col("last").alias("previous"),
    )
    is_within_ttl = F.coalesce(
        F.col("time") - F.col("previous") < ttl_micros, F.lit(False)
    )
    return period_bounds.join(previous_periods, [*_CELL_KEYS, "period"], "left").select(
        *_INSTANT_KEYS, "period", is_within_ttl.alias("follows")
    )


def _next_call_pointers(
    instants: DataFrame, continuation_periods: DataFrame, ttl_micros: int
) -> DataFrame:
    """Map each timestamp in the period before a continuation period to its ``target``, the call that would follow it.

    For any other timestamp, the next call is the first report after an inactivity gap.
    """
    with_period = instants.select(
        *_INSTANT_KEYS, _period_start(ttl_micros).alias("period")
    )

    def filter_to_periods(*offsets: int) -> DataFrame:
        periods = F.explode(
            F.array(*(F.col("period") + offset * ttl_micros for offset in offsets))
        ).alias("period")
        return with_period.join(
            continuation_periods.select(*_CELL_KEYS, periods),
            [*_CELL_KEYS, "period"],
            "left_semi",
        )

    # Negate time so the backward as-of join finds the first timestamp at or after the expiry.
    expiries = filter_to_periods(-1).select(
        *_INSTANT_KEYS, "period", (-F.col("time") - ttl_micros).alias("negated")
    )
    targets = filter_to_periods(0, 1).select(
        *_CELL_KEYS, (-F.col("time")).alias("negated")
    )
    pointers = asof_join(expiries, targets, _CELL_KEYS, "negated").withColumn(
        "target", -F.col("match.negated")
    )
    return pointers.where(F.col("target") < F.col("period") + 3 * ttl_micros).select(
        *_INSTANT_KEYS, "target"
    )


def _find_call_times(instants: DataFrame, ttl_micros: int) -> DataFrame:
    """Find the API call timestamps by pointer doubling, in O(log L) iterations for a longest chain of length L.

    ``pointers`` maps a timestamp to the call that would come n steps later, and ``calls`` holds each
    chain's first n calls; every iteration doubles n. Chains from neighbouring timestamps converge quickly
    and unreachable timestamps are pruned, so each iteration processes less data.
    """
    periods = materialize(_summarize_periods(instants, ttl_micros), "periods")
    calls = periods.where("NOT follows").select(*_INSTANT_KEYS)
    pointers = _next_call_pointers(instants, periods.where("follows"), ttl_micros)
    pointers = materialize(
        pointers.join(
            calls.toDF(*_CELL_KEYS, "target"), [*_CELL_KEYS, "target"], "left_anti"
        ),
        "call-hops",
    )
    target_keys = [*_CELL_KEYS, F.col("target").alias("time")]
    while not pointers.isEmpty():
        calls = calls.unionByName(
            materialize(
                pointers.join(calls, _INSTANT_KEYS, "left_semi").select(*target_keys),
                "calls",
            )
        )
        reachable = pointers.join(
            calls.unionByName(pointers.select(*target_keys)).distinct(),
            _INSTANT_KEYS,
            "left_semi",
        )
        doubled = reachable.select(*target_keys, F.col("time").alias("origin")).join(
            pointers, _INSTANT_KEYS
        )
        pointers = materialize(
            doubled.select(*_CELL_KEYS, F.col("origin").alias("time"), "target"),
            "call-hops",
        )
    return calls


def _match_reports_to_calls(reports: DataFrame, ttl_micros: int) -> DataFrame:
    instants = materialize(
        reports.groupBy(*_INSTANT_KEYS).agg(F.min("report_id").alias("call_report_id")),
        "instants",
    )
    period = _period_start(ttl_micros)
    # A call's TTL overlaps two periods, and each period joins to at most two calls.
    calls = instants.join(
        _find_call_times(instants, ttl_micros), _INSTANT_KEYS, "left_semi"
    ).select(
        *_CELL_KEYS,
        F.explode(F.array(period, period + ttl_micros)).alias("period"),
        F.col("time").alias("called"),
        "call_report_id",
    )
    return (
        reports.withColumn("period", period)
        .join(calls, [*_CELL_KEYS, "period"])
        .where((F.col("time") - F.col("called")).between(0, ttl_micros - 1))
        .select("report_id", *_CELL_KEYS, "call_report_id")
    )


def weather_cache_calls(
    reports: DataFrame, ttl_seconds: int = WEATHER_TTL_SECONDS
) -> DataFrame:
    """Map each report with an event time and finite coordinates to its cell and the report whose API call serves it.

    Within a cell, reports are ordered by time and then id. A cache hit does not refresh the TTL.
    """
    if ttl_seconds <= 0:
        raise ValueError("A reply must live for some time")
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    cells_per_degree = 10**FRESH_NEARBY.decimals
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    keyed_reports = reports.where(
        F.col("event_time").isNotNull() & is_finite(latitude) & is_finite(longitude)
    ).select(
        "report_id",
        F.floor(latitude * cells_per_degree + 0.5).alias("cell_lat"),
        F.floor(longitude * cells_per_degree + 0.5).alias("cell_lon"),
        epoch_micros(F.col("event_time")).alias("time"),
    )
    is_call = F.col("report_id") == F.col("call_report_id")
    return _match_reports_to_calls(keyed_reports, ttl_micros).select(
        "report_id", *_CELL_KEYS, is_call.alias("is_call"), "call_report_id"
    )
