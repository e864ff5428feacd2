"""Scalability tests covering physical query plans and correctness under heavy data skew."""

import random
import re
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadrisk.functions.text import WHITE_SPACE
from roadrisk.operators import weather as weather_operators
from roadrisk.operators.joins import asof_join, join_results_by_key
from roadrisk.operators.ranking import top_k
from roadrisk.operators.weather_cache import weather_cache_calls
from roadrisk.plans import (
    collisions,
    dashboard,
    maps,
    models,
    preparation,
    weather,
    weather_sql,
)
from roadrisk.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    run_sql,
    write_tables,
)

# Thresholds at which a few megabytes behave like a table that is too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
}


def get_final_adaptive_plan(df):
    """Return the final AQE plan with its "Initial Plan" sections removed."""
    normalized_plan = get_executed_plan(df).replace(WHITE_SPACE, "")
    return re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n?)*", "", normalized_plan
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.state_risk_ranking,
        dashboard.accident_summary,
        dashboard.time_profile,
        dashboard.date_range_presets,
        dashboard.road_feature_stats,
        preparation.cleaning_audit,
        collisions.collision_overview,
        collisions.factor_frequency,
        collisions.factors_by_borough,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_use_single_scan_and_no_joins(spark, small_dir, query):
    plan = get_final_adaptive_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        weather.weather_for_reports,
        weather.last_known_weather_for_reports,
        maps.streets_near_collisions,
        maps.street_casualty_summary,
        maps.collision_zones,
        models.evaluation_metrics,
        collisions.collision_upsert_stream,
    ],
    ids=lambda query: query.__name__,
)
def test_joins_run_without_broadcast_or_python_udfs(
    spark, small_dir, spark_settings, query
):
    expected = collect_rows(query(spark, small_dir))
    spark_settings(LARGE_SCALE_CONF)
    result = query(spark, small_dir)
    assert not re.search("Broadcast|Cartesian|Python", get_executed_plan(result))
    assert_same_rows(result, expected)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, spark_settings
):
    spark_settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(
        dashboard.state_risk_ranking(spark, small_dir, "2020-01-01", "2020-12-31")
    )
    assert (
        "GreaterThanOrEqual(start_time,2020-01-01T00:00), LessThan(start_time,2021-01-01T00:00)"
        in plan
    )
    assert (
        "ReadSchema: struct<severity:int,start_time:timestamp_ntz,state:string>" in plan
    )


def test_each_weather_payload_is_parsed_once(spark, small_dir):
    assert (
        get_final_adaptive_plan(weather.weather_for_reports(spark, small_dir)).count(
            "concat([, payload"
        )
        == 1
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("group", F.col("id") % 2)
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_final_adaptive_plan(top_k(df, [F.desc("id")], 5, per=["group"])),
    )


def test_join_results_by_key_splits_skewed_partitions(spark, spark_settings):
    spark_settings(LARGE_SCALE_CONF)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(150_000, numPartitions=16).select(
        "id", skewed_key.alias("key"), F.md5(F.bin("id")).alias("text")
    )
    joined_df = join_results_by_key(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)


def test_asof_join_handles_hot_key_with_duplicate_timestamps(spark, spark_settings):
    """A naive join on the hot key would produce billions of candidate pairs."""
    spark_settings(LARGE_SCALE_CONF)
    base_df = spark.range(150_000, numPartitions=16).withColumn("key", F.lit(1))
    left_df = base_df.withColumn(
        "time", F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id"))
    )
    right_df = base_df.select(
        "key", (F.col("id") - F.col("id") % 7).alias("time"), F.col("id").alias("value")
    )
    joined_df = asof_join(left_df, right_df, ["key"], "time", slice_width=1000)
    expected = F.least(F.col("time") - F.col("time") % 7 + 6, F.lit(149_999))
    assert tuple(
        joined_df.agg(
            F.count("*"), F.count_if(F.col("match.value") == expected)
        ).first()
    ) == (150_000, 150_000)


_keyed_values_strategy = st.lists(
    st.tuples(st.sampled_from([None, 1, 2]), st.none() | st.integers(-20, 20)),
    min_size=15,
    max_size=40,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(_keyed_values_strategy, _keyed_values_strategy, st.sampled_from([1, 3, 100]))
def test_asof_join_matches_brute_force_search(spark, left, right, slice_width):
    def create_df(records):
        return spark.createDataFrame(
            [(*record, n) for n, record in enumerate(records)],
            "key int, time bigint, n int",
        )

    def find_latest_match(key, time):
        candidates = [
            (t, n)
            for n, (k, t) in enumerate(right)
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = asof_join(
        create_df(left), create_df(right), ["key"], "time", slice_width
    )
    actual = sorted((row.n, row.match and row.match.n) for row in joined_df.collect())
    assert actual == [(n, find_latest_match(*record)) for n, record in enumerate(left)]


@pytest.mark.parametrize(
    "lookup", [weather_operators.FRESH_NEARBY, weather_operators.LAST_KNOWN]
)
def test_large_batch_is_not_broadcast(spark, odd_dir, spark_settings, lookup):
    spark_settings(LARGE_SCALE_CONF)
    reports, observations = (
        load_table(spark, odd_dir, name)
        for name in ("incident_reports", "weather_observations")
    )
    pruned_df = weather_operators.prune_observations(reports, observations, lookup)
    assert "Broadcast" not in get_executed_plan(pruned_df)
    assert_same_rows(
        weather_operators.enrich_with_weather(reports, pruned_df, lookup),
        weather_operators.enrich_with_weather(reports, observations, lookup),
    )


def test_cache_calls_match_reference_with_hot_cells_ties_and_ttl_boundaries(
    spark, tmp_path
):
    rng = random.Random(5)
    start = datetime(1969, 12, 31, 23)
    offsets_by_latitude = {
        40.0: [rng.randrange(4 * 3600) for _ in range(400)],
        41.0: [100 * rng.randrange(40) + rng.choice([0, 86_400]) for _ in range(150)],
        42.0: [7] * 120,
        43.0: [0, 299, 300, 599],
        44.0: list(range(0, 6000, 300)),
        45.0: list(range(0, 30_000, 299)),
        46.0: [rng.randrange(20 * 3600) for _ in range(400)],
    }
    events = [
        (latitude, offset)
        for latitude, offsets in offsets_by_latitude.items()
        for offset in offsets
    ]
    reports = [
        {
            "report_id": report_id,
            "latitude": latitude,
            "longitude": 5.0,
            "event_time": start + timedelta(seconds=offset),
        }
        for report_id, (latitude, offset) in enumerate(events)
    ]
    input_dir = write_tables(tmp_path, incident_reports=reports)
    calls = weather_cache_calls(load_table(spark, input_dir, "incident_reports"))
    last_call_ids, expected_call_ids = {}, {}
    for report_id, (latitude, offset) in sorted(
        enumerate(events), key=lambda entry: entry[1]
    ):
        if (
            latitude not in last_call_ids
            or offset - events[last_call_ids[latitude]][1] >= 300
        ):
            last_call_ids[latitude] = report_id
        expected_call_ids[report_id] = last_call_ids[latitude]
    assert (
        dict(calls.select("report_id", "call_report_id").collect()) == expected_call_ids
    )
    assert_same_rows(calls, run_sql(input_dir, weather_sql.WEATHER_CACHE_CALLS))
