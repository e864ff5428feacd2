"""Tests for multiple producers, state subscription switching and live job views. All messages are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest

from roadrisk.jobs.consume_events import EventConsumer
from roadrisk.jobs.live_scoring import LiveScoringJob, PredictionFeed
from roadrisk.operators import messages, weather
from roadrisk.plans import live
from roadrisk.sources.tables import load_table, stream_table
from roadrisk.streaming.logs import FolderLog
from tests.support import (
    assert_valid_predictions,
    get_executed_plan,
    collect_rows,
    read_table_rows,
    write_rows,
    write_tables,
)

TRIGGER_INTERVAL = "100 milliseconds"
EVENT = {
    "timestamp": "2024-03-01T10:00:00",
    "latitude": 39.1,
    "longitude": -98,
    "hour": 10,
    "day_of_week": 6,
}


def make_message(message_id, topic, day, value):
    payload = value if value is None or isinstance(value, str) else json.dumps(value)
    return {
        "message_id": message_id,
        "topic": topic,
        "received_at": datetime(2024, 3, day),
        "msg_value": payload,
    }


def process_all_available(job):
    for query in job.queries:
        query.processAllAvailable()


def test_message_ids_are_deduplicated_per_producer(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path / "log"))
    for producer in ("west", "east", "west"):
        rows = [
            (
                message_id,
                "accident-all",
                None,
                json.dumps({"id": f"{producer} {message_id}"}),
            )
            for message_id in (1, 2, 3)
        ]
        batch = spark.createDataFrame(
            rows, "message_id long, topic string, msg_key string, msg_value string"
        )
        log.publish(batch, producer)
    consumer = EventConsumer(log, str(tmp_path / "job"))
    consumer.catch_up()
    latest_first = [row.id for row in consumer.buffers().orderBy("position").collect()]
    assert latest_first == ["east 3", "east 2", "east 1", "west 3", "west 2", "west 1"]
    assert log.read(messages.PREDICTIONS_TOPIC).inputFiles() == []


def test_scorer_skips_messages_before_subscription_and_does_not_republish(
    spark, saved_forest, tmp_path
):
    arrivals = [
        (topic, day)
        for day in (1, 2, 3, 4)
        for topic in ("accident-all", "accident-bv")
    ]
    input_dir = write_tables(
        tmp_path,
        topic_messages=[
            make_message(n, *arrival, EVENT) for n, arrival in enumerate(arrivals)
        ],
    )
    job_kwargs = {"models": saved_forest, "folder": str(tmp_path / "job")}
    rows = collect_rows(
        live.switch_scoring_state(
            spark, input_dir, since="2024-03-02", at="2024-03-04", **job_kwargs
        )
    )
    scored = sorted((row["message_id"], row["topic"]) for row in rows)
    assert scored == [(2, "accident-all"), (4, "accident-all"), (7, "accident-bv")]
    assert_valid_predictions(rows)
    assert (
        live.score_event_stream(spark, input_dir, state=None, **job_kwargs).count() == 3
    )


def test_each_switch_clears_feed(spark, tmp_path):
    arrivals = [(1, "BV"), (1, "XX"), (2, "BV"), (2, "bv"), (3, "XX"), (4, "XX")]
    rows = [
        make_message(n, messages.PREDICTIONS_TOPIC, day, {"state": state})
        for n, (day, state) in enumerate(arrivals)
    ]
    input_dir = write_tables(tmp_path, topic_messages=rows)
    switches = [("BV", "2024-03-02"), ("BV", "2024-03-03"), (None, "2024-03-04")]
    feeds = live.switch_prediction_feed(spark, input_dir, switches)
    assert [row[:5] for row in feeds.orderBy("period", "position").collect()] == [
        (1, 1, None, 2, 1),
        (1, 2, None, 2, 0),
        (2, 1, "BV", 1, 2),
        (3, 0, "BV", 0, None),
        (4, 1, None, 1, 5),
    ]


def test_running_feed_switches_and_persists_state_filter(spark, tmp_path):
    def write_predictions(day, *states):
        rows = [
            make_message(
                10 * day + n, messages.PREDICTIONS_TOPIC, day, {"state": state}
            )
            for n, state in enumerate(states)
        ]
        write_rows(tmp_path / "log" / f"{day}.parquet", "topic_messages", rows)

    write_predictions(1, "BV", "XX")
    log = FolderLog(spark, str(tmp_path / "log"))
    feed = PredictionFeed(log, str(tmp_path / "job"))
    feed.start(TRIGGER_INTERVAL)
    try:
        process_all_available(feed)
        assert feed.status() == {"current_state": None, "feed_size": 2}
        feed.switch("BV", "2024-03-02")
        assert feed.status() == {"current_state": "BV", "feed_size": 0}
        write_predictions(2, "BV", "XX")
        process_all_available(feed)
        with pytest.raises(ValueError, match="precede"):
            feed.switch(None, "2024-03-01")
    finally:
        feed.stop()
    assert PredictionFeed(log, str(tmp_path / "job")).status() == {
        "current_state": "BV",
        "feed_size": 1,
    }


def test_counts_and_alerts_update_while_job_runs(
    spark, small_dir, saved_forest, tmp_path
):
    inputs = {
        name: read_table_rows(small_dir, name)
        for name in ("weather_observations", "state_names")
    }
    input_dir = write_tables(tmp_path, **inputs)
    job_dir = str(tmp_path / "job")
    reports = sorted(
        read_table_rows(small_dir, "incident_reports"), key=lambda row: row["report_id"]
    )
    landing_dir = tmp_path / "incident_reports.parquet"
    log = FolderLog(spark, f"{job_dir}/log")
    landing_dir.mkdir()
    stream = stream_table(spark, str(landing_dir), "incident_reports")
    state_names = load_table(spark, input_dir, "state_names")
    job = LiveScoringJob(
        stream,
        f"{input_dir}/weather_observations.parquet",
        state_names,
        saved_forest,
        log,
        job_dir,
    )
    job.start(TRIGGER_INTERVAL)
    try:
        for part, batch in enumerate([reports[:20], reports[20:]]):
            write_rows(landing_dir / f"{part}.parquet", "incident_reports", batch)
            process_all_available(job)
            published = messages.decode_predictions(
                log.read(messages.PREDICTIONS_TOPIC)
            )
            scored = sorted(
                published.select("message_id", "predicted_severity").collect(),
                reverse=True,
            )
            counts = Counter(severity for _, severity in scored[:50])
            alert_ids = [report_id for report_id, severity in scored if severity > 2][
                :10
            ]
            assert (
                Counter(
                    {
                        row.severity: row.predictions
                        for row in job.feed.severity_counts().collect()
                    }
                )
                == counts
            )
            assert [
                row.message_id
                for row in job.feed.alerts().orderBy("position").collect()
            ] == alert_ids
    finally:
        job.stop()
    views = (
        live.live_dashboard_views(spark, input_dir, saved_forest, job_dir)
        .orderBy("view", "position")
        .collect()
    )
    assert [row.report_id for row in views] == [
        *alert_ids,
        *[None] * 4,
        *(report_id for report_id, _ in scored[:50]),
    ]
    assert [row.predictions for row in views[10:14]] == [
        counts[severity] for severity in (1, 2, 3, 4)
    ]
    assert {row.scored for row in views} == {len(scored)}


def test_dead_letters_include_reason_and_invalid_fields(spark, tmp_path):
    cases = [
        (None, "unreadable", []),
        ("[1]", "unreadable", []),
        (
            "{}",
            "unscorable",
            ["day_of_week", "hour", "latitude", "longitude", "timestamp"],
        ),
        (
            json.dumps(EVENT | {"latitude": "39.1", "hour": 1.5}),
            "unscorable",
            ["hour", "latitude"],
        ),
        (
            json.dumps(EVENT | {"timestamp": "2024-02-30T10:00:00"}),
            "unscorable",
            ["timestamp"],
        ),
    ]
    values = [*(value for value, _, _ in cases), EVENT, EVENT | {"hour": 99, "city": 5}]
    rows = [
        *(make_message(n, "accident-all", 1, value) for n, value in enumerate(values)),
        make_message(9, "accident-bv", 1, ""),
    ]
    dead_letters = live.event_dead_letters(
        spark, write_tables(tmp_path, topic_messages=rows)
    )
    assert [row[3:] for row in dead_letters.orderBy("message_id").collect()] == cases


def test_overflowing_numbers_and_stringified_objects_are_type_mismatches(spark):
    values = spark.createDataFrame(
        [('{"city": 1e999}',), ('{"city": "Infinity"}',)], "msg_value string"
    )
    assert [row.city for row in messages.decode_events(values).collect()] == [
        None,
        "Infinity",
    ]
    response = {"main": {"temp": 1, "humidity": 1, "pressure": 1}, "wind": {"speed": 1}}
    condition = {"main": "Rain"}
    payloads = [
        (json.dumps(response | {"weather": [entry], "tags": ["a"]}),)
        for entry in (condition, json.dumps(condition))
    ]
    assert (
        weather.parse_observations(
            spark.createDataFrame(payloads, "payload string")
        ).count()
        == 1
    )


def test_only_late_reports_scan_weather_history(spark, spark_settings, tmp_path):
    spark_settings({"spark.sql.maxMetadataStringLength": 2000})
    response = {
        "main": {"temp": 1, "humidity": 1, "pressure": 1},
        "wind": {"speed": 1},
        "weather": [{"main": "Fog"}],
    }
    location = {"latitude": 1.0, "longitude": 2.0}
    days = {day: datetime(2024, 3, day) for day in (1, 5, 9)}
    weather_rows = [
        location
        | {"observation_id": n, "observed_at": days[n], "payload": json.dumps(response)}
        for n in days
    ]
    report_rows = [
        location | {"report_id": day, "event_time": days[day] + timedelta(minutes=1)}
        for day in (1, 9)
    ]
    input_dir = write_tables(
        tmp_path, weather_observations=weather_rows, incident_reports=report_rows
    )
    reports, history = (
        load_table(spark, input_dir, name)
        for name in ("incident_reports", "weather_observations")
    )

    pruned = weather.prune_observations(reports, history, weather.FRESH_NEARBY)
    assert sorted(row.observation_id for row in pruned.collect()) == [1, 9]
    assert "GreaterThanOrEqual(observed_at,2024-03-08T23:56)" in get_executed_plan(
        pruned
    )

    latest = spark.createDataFrame(
        weather.latest_observations(history, weather.LAST_KNOWN).toArrow(),
        history.schema,
    )
    on_time = weather.last_known_observations(
        reports.where("report_id = 9"), latest, history, weather.LAST_KNOWN
    )
    assert [row.observation_id for row in on_time.collect()] == [9]
    assert "weather_observations" not in get_executed_plan(on_time)
    with_late = weather.last_known_observations(
        reports, latest, history, weather.LAST_KNOWN
    )
    assert sorted(row.observation_id for row in with_late.collect()) == [1, 9]
