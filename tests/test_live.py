"""Tests for streaming query results across micro-batching, restarts and checkpoint recovery."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadrisk.jobs.consume_events import EventConsumer
from roadrisk.jobs.live_scoring import (
    EventPublishingJob,
    EventScorer,
    LiveScoringJob,
    PredictionFeed,
    read_prediction_stream,
)
from roadrisk.ml.store import load_model
from roadrisk.operators import events, messages
from roadrisk.operators.predictions import UNSCORABLE_REASON, severity_alerts
from roadrisk.plans import live, live_sql, weather_sql
from roadrisk.sources.tables import (
    load_table,
    split_by_outcome,
    stream_table,
    with_outcome,
)
from roadrisk.streaming.chain import JobChain
from roadrisk.streaming.logs import FolderLog, from_kafka, start_producer, to_kafka
from roadrisk.streaming.sinks import TableSink, start_foreach_batch
from roadrisk.streaming.views import RecentBuffer, TopicCounts
from tests.support import (
    assert_valid_predictions,
    assert_same_rows,
    uncommit_last_batch,
    collect_rows,
    run_sql,
    read_table_rows,
    write_rows,
)

TRIGGER_INTERVAL = "100 milliseconds"


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_decoded_events(spark, folder):
    decoded = live.decode_event_stream(spark, folder)
    assert_same_rows(
        decoded.drop("processed_at"), run_sql(folder, live_sql.DECODED_EVENTS)
    )
    assert datetime.fromisoformat(decoded.first().processed_at)


def test_event_and_alert_buffers(spark, folder):
    buffers = live.consume_event_feed(spark, folder)
    assert_same_rows(
        buffers.drop("processed_at"), run_sql(folder, live_sql.EVENT_BUFFERS)
    )


def test_published_events(spark, folder):
    published = collect_rows(live.publish_enriched_events(spark, folder))
    reports_by_id = {
        row["report_id"]: row for row in run_sql(folder, live_sql.STAMP_REPORTS)
    }
    weather_by_report = {
        row["report_id"]: row
        for row in run_sql(folder, weather_sql.WEATHER_FOR_REPORTS)
    }
    for message in published:
        event = json.loads(message.pop("msg_value"))
        report_id = message["report_id"]
        source = (
            "observed" if weather_by_report[report_id]["observation_id"] else "standard"
        )
        expected = (
            reports_by_id[report_id]
            | weather_by_report[report_id]
            | message
            | {"weather_source": source}
        )
        assert event == {name: expected[name] for name in messages.EVENT_FIELDS}
    assert_same_rows(published, run_sql(folder, live_sql.EVENT_ROUTES))


def test_stream_scoring_equals_batch_scoring(spark, folder, saved_forest):
    decoded = messages.decode_events(
        FolderLog(spark, f"{folder}/topic_messages.parquet").read(
            messages.ALL_EVENTS_TOPIC
        )
    )
    batch = load_model(spark, saved_forest).score(
        events.with_month(decoded).where(events.is_scorable())
    )
    streamed = live.score_event_stream(spark, folder, models=saved_forest).drop(
        "processed_at"
    )
    rows = collect_rows(streamed)
    assert_same_rows(
        rows,
        batch.withColumnRenamed("sunrise_sunset", "time_of_day").select(
            *streamed.columns
        ),
    )
    assert len(rows) == len(run_sql(folder, live_sql.EVENT_FEATURE_STREAM))
    assert_valid_predictions(rows)


def test_scorer_scores_or_dead_letters_every_subscribed_message(
    spark, odd_dir, saved_forest, tmp_path
):
    source = FolderLog(spark, f"{odd_dir}/topic_messages.parquet")
    target = FolderLog(spark, str(tmp_path / "log"))
    EventScorer(source, target, saved_forest, str(tmp_path), state="BV").catch_up()
    predictions, alerts, dead_letters = (
        {row["message_id"]: row for row in collect_rows(target.read(topic))}
        for topic in (
            messages.PREDICTIONS_TOPIC,
            messages.SEVERITY_ALERTS_TOPIC,
            messages.DEAD_LETTER_TOPIC,
        )
    )
    consumed = {
        row["message_id"]: row["msg_value"]
        for row in collect_rows(source.read("accident-bv"))
    }
    assert sorted([*predictions, *dead_letters]) == sorted(consumed)
    assert {row["msg_key"] for row in dead_letters.values()} == {
        messages.UNREADABLE_REASON,
        UNSCORABLE_REASON,
    }
    assert all(
        row["msg_value"] == consumed[message_id]
        for message_id, row in dead_letters.items()
    )
    assert alerts.keys() <= predictions.keys()
    for message_id, row in predictions.items():
        prediction = json.loads(row["msg_value"])
        level = {3: "WARNING", 4: "CRITICAL"}.get(prediction["predicted_severity"])
        assert (row["msg_key"], len(prediction), message_id in alerts) == (
            None,
            17,
            level is not None,
        )
        assert level is None or json.loads(
            alerts[message_id]["msg_value"]
        ) == prediction | {"alert_level": level}


def test_live_scoring_end_to_end(spark, folder, saved_forest):
    rows = collect_rows(live.live_scoring_end_to_end(spark, folder, saved_forest))
    expected_sql = f"""SELECT report_id, event_id, state, weather_condition
        FROM incident_reports JOIN ({weather_sql.WEATHER_FOR_REPORTS}) USING (report_id)
        WHERE event_time IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)"""
    assert_same_rows(
        [dict(list(row.items())[:4]) for row in rows], run_sql(folder, expected_sql)
    )
    assert_valid_predictions(rows)
    assert all(
        row["alert_level"]
        == {3: "WARNING", 4: "CRITICAL"}.get(row["predicted_severity"])
        for row in rows
    )


def test_live_scoring_job_resumes_after_stop(spark, small_dir, saved_forest, tmp_path):
    reports = read_table_rows(small_dir, "incident_reports")
    log = FolderLog(spark, str(tmp_path / "log"))
    weather_path = f"{small_dir}/weather_observations.parquet"
    state_names = load_table(spark, small_dir, "state_names")
    for part in range(2):
        write_rows(
            tmp_path / "reports" / f"{part}.parquet",
            "incident_reports",
            reports[part::2],
        )
        stream = stream_table(spark, str(tmp_path / "reports"), "incident_reports")
        job = LiveScoringJob(
            stream, weather_path, state_names, saved_forest, log, str(tmp_path / "job")
        )
        job.start(TRIGGER_INTERVAL)
        for query in job.queries:
            query.processAllAvailable()
        assert job.feed.read().count() == 50
        job.stop()
        assert not spark.streams.active
    single_run = live.live_scoring_end_to_end(
        spark, small_dir, saved_forest
    ).withColumnRenamed("report_id", "message_id")
    resumed = messages.decode_predictions(log.read(messages.PREDICTIONS_TOPIC))
    assert_same_rows(
        resumed.select("message_id", "probabilities"),
        single_run.select("message_id", "probabilities"),
    )
    latest = single_run.orderBy(F.desc("message_id")).limit(50)
    assert_same_rows(job.feed.read().select("message_id"), latest.select("message_id"))


def test_scorer_requires_saved_model(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path / "log"))
    with pytest.raises(FileNotFoundError):
        EventScorer(log, log, str(tmp_path / "models"), str(tmp_path))


def test_publishing_is_idempotent_on_replay_and_uses_new_weather(
    spark, odd_dir, tmp_path
):
    reports = read_table_rows(odd_dir, "incident_reports")
    log = FolderLog(spark, str(tmp_path / "log"))
    without_event_time = [row for row in reports if row["event_time"] is None]
    with_event_time = [row for row in reports if row["event_time"]]
    batches = [
        (without_event_time, []),
        (with_event_time, read_table_rows(odd_dir, "weather_observations")),
    ]
    for part, (new_reports, new_weather) in enumerate(batches):
        write_rows(
            tmp_path / "reports" / f"{part}.parquet", "incident_reports", new_reports
        )
        write_rows(
            tmp_path / "weather" / f"{part}.parquet",
            "weather_observations",
            new_weather,
        )
        stream = stream_table(spark, str(tmp_path / "reports"), "incident_reports")
        state_names = load_table(spark, odd_dir, "state_names")
        job = EventPublishingJob(
            stream, str(tmp_path / "weather"), state_names, log, str(tmp_path / "job")
        )
        job.catch_up()
        uncommit_last_batch(tmp_path / "job")
    expected_sql = f"SELECT topic, count(*) AS messages FROM ({live_sql.EVENT_ROUTES}) GROUP BY topic"
    assert_same_rows(
        job.counts.read().drop("last_message_id"), run_sql(odd_dir, expected_sql)
    )


def test_producer_republishes_with_new_checkpoint(spark, odd_dir, tmp_path):
    source = FolderLog(spark, f"{odd_dir}/topic_messages.parquet")
    target = FolderLog(spark, str(tmp_path / "log"))
    for checkpoint_name in ("first", "second"):
        start_producer(
            source.subscribe(), target, str(tmp_path / checkpoint_name)
        ).awaitTermination()
    assert target.read().count() == 2 * source.read().count()


def _make_alert_sink(log, folder):
    return TableSink(severity_alerts(read_prediction_stream(log)), folder)


def _make_state_buffers(log, folder):
    return RecentBuffer(read_prediction_stream(log), folder, 50, per=["state"])


@pytest.mark.parametrize(
    ("make_sink", "sql"),
    [
        (_make_alert_sink, live_sql.SEVERITY_ALERT_STREAM),
        (PredictionFeed, live_sql.LIVE_PREDICTION_FEED),
        (_make_state_buffers, live_sql.RECENT_PREDICTIONS_BY_STATE),
        (
            lambda log, folder: TopicCounts(log.subscribe(), folder),
            live_sql.TOPIC_COUNTS,
        ),
    ],
    ids=["table", "buffer", "buffer per state", "counts"],
)
def test_sink_output_is_unaffected_by_batching_restarts_and_replays(
    spark, odd_dir, tmp_path, make_sink, sql
):
    """The edge-case messages are shuffled, so each micro-batch contains both early and late messages."""
    input_rows = read_table_rows(odd_dir, "topic_messages")
    log = FolderLog(spark, str(tmp_path / "log"), files_per_batch=1)
    for parts in ((0, 1), (2,)):
        for part in parts:
            write_rows(
                tmp_path / "log" / f"{part}.parquet",
                "topic_messages",
                input_rows[part::3],
            )
        sink = make_sink(log, str(tmp_path / "job"))
        sink.catch_up()
        uncommit_last_batch(tmp_path / "job")
    expected = run_sql(odd_dir, sql)
    assert_same_rows(sink.read().select(*expected[0]), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (live.weather_alert_stream, live_sql.WEATHER_ALERT_STREAM),
        (live.latest_severity_alerts, live_sql.LATEST_SEVERITY_ALERTS),
        (live.live_severity_counts, live_sql.LIVE_SEVERITY_COUNTS),
        (live.switch_state_subscription, live_sql.SWITCH_STATE_SUBSCRIPTION),
    ],
    ids=["weather alerts", "latest alerts", "severity counts", "switch"],
)
def test_query_resumes_from_job_directory(spark, odd_dir, tmp_path, query, sql):
    """The first log file is deleted before the second run, so its messages can only come from the job directory."""
    input_rows = read_table_rows(odd_dir, "topic_messages")
    for part in range(2):
        input_path = tmp_path / "topic_messages.parquet" / f"{part}.parquet"
        write_rows(input_path, "topic_messages", input_rows[part::2])
        result = query(spark, str(tmp_path), folder=str(tmp_path / "job"))
        input_path.unlink()
    assert_same_rows(result, run_sql(odd_dir, sql))


def test_malformed_messages_are_rejected_with_raw_payload(spark, odd_dir, tmp_path):
    decoded = messages.decode_events(
        FolderLog(spark, f"{odd_dir}/topic_messages.parquet").subscribe("accident-all")
    )
    rejected = split_by_outcome(
        TableSink(with_outcome(decoded), str(tmp_path), ["outcome"]).catch_up()
    ).rejected
    expected_sql = f"""SELECT message_id, msg_value AS raw FROM topic_messages
        ANTI JOIN ({live_sql.DECODED_EVENTS}) USING (message_id) WHERE topic = 'accident-all'"""
    assert_same_rows(
        rejected.select("message_id", "raw"), run_sql(odd_dir, expected_sql)
    )


def test_no_state_filter_returns_all_predictions(spark, odd_dir):
    log = FolderLog(spark, f"{odd_dir}/topic_messages.parquet")
    valid_predictions = messages.drop_malformed(
        messages.decode_predictions(log.read(messages.PREDICTIONS_TOPIC))
    )
    assert (
        live.state_prediction_stream(spark, odd_dir, state=None).count()
        == valid_predictions.count()
    )


def test_running_consumer_switches_subscription(spark, tmp_path):
    def write_message(message_id, topic, day):
        message = {
            "message_id": message_id,
            "topic": topic,
            "received_at": datetime(2024, 3, day),
            "msg_value": "{}",
        }
        write_rows(
            tmp_path / "log" / f"{message_id}.parquet", "topic_messages", [message]
        )

    def await_buffered_ids():
        for query in spark.streams.active:
            query.processAllAvailable()
        return sorted(row.message_id for row in consumer.buffers().collect())

    write_message(1, "accident-all", 1)
    write_message(2, "accident-bv", 1)
    log = FolderLog(spark, str(tmp_path / "log"))
    consumer = EventConsumer(log, str(tmp_path / "job"), archive=True)
    consumer.start(TRIGGER_INTERVAL)
    assert await_buffered_ids() == [1]
    consumer.switch("BV", at=datetime(2024, 3, 2))
    assert await_buffered_ids() == []
    write_message(3, "accident-bv", 2)
    write_message(4, "accident-all", 2)
    assert await_buffered_ids() == [3]
    consumer.switch("bv")
    assert await_buffered_ids() == [3]
    consumer.stop()

    write_message(5, "accident-bv", 3)
    consumer = EventConsumer(log, str(tmp_path / "job"), archive=True)
    consumer.catch_up()
    assert (consumer.topic, await_buffered_ids()) == ("accident-bv", [3, 5])
    assert sorted(row.message_id for row in consumer.consumed().collect()) == [1, 3, 5]


def test_stage_failure_stops_job_chain(spark, odd_dir, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("made-up failure")

    stream = FolderLog(spark, f"{odd_dir}/topic_messages.parquet").subscribe()
    chain = JobChain(
        TopicCounts(stream, str(tmp_path / "counts")).start,
        lambda interval: start_foreach_batch(
            stream, fail_batch, str(tmp_path / "failing"), interval
        ),
    )
    chain.start(TRIGGER_INTERVAL)
    with pytest.raises(Exception, match="made-up failure"):
        chain.wait()
    assert not spark.streams.active


def test_kafka_record_round_trip(spark, odd_dir):
    sent = load_table(spark, odd_dir, "topic_messages").drop("received_at")
    metadata = {
        "timestamp": F.timestamp_seconds(F.lit(1_700_000_000)),
        "partition": F.lit(3),
        "offset": F.lit(9),
    }
    records = to_kafka(sent).withColumns(
        {**metadata, **{name: F.col(name).cast("binary") for name in ("key", "value")}}
    )
    assert_same_rows(from_kafka(records).drop("received_at", "arrival"), sent)
    without_headers = records.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    large_position = {"partition": F.lit(3 + 1024), "offset": F.lit(9 + 2**40)}
    assert tuple(
        from_kafka(without_headers.withColumns(large_position)).first().arrival
    ) == (17 * 10**14, "1027", 9 + 2**40, 0)
