"""Streaming jobs that each run until all available input has been processed.

Each job takes a ``folder`` for its checkpoint and output. Rerunning with the same folder resumes from the
checkpoint and processes only new data. By default, a job starts from the beginning in a scratch folder.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.severity import alert_level
from roadrisk.jobs import live_scoring
from roadrisk.jobs.consume_events import EventConsumer
from roadrisk.ml.training import ForestParams
from roadrisk.operators import events, messages, predictions
from roadrisk.operators.cleaning import select_features
from roadrisk.plans.models import train_and_save
from roadrisk.schemas import COORDINATE_COLUMNS, ROAD_FLAG_COLUMNS
from roadrisk.sources.tables import (
    load_table,
    split_by_outcome,
    stream_table,
    table_path,
    with_outcome,
)
from roadrisk.streaming.logs import FolderLog
from roadrisk.streaming.sinks import TableSink
from roadrisk.streaming.views import RecentBuffer, TopicCounts
from roadrisk.workspace import scratch_folder

# Feed subscription changes as (state, timestamp) pairs.
FEED_SWITCHES = (
    ("BV", "2024-03-04 00:00:00"),
    ("BV", "2024-03-10 12:00:00"),
    (None, "2024-03-10 23:30:00"),
)

Folder = str | None

_IDENTITY_COLUMNS = ("message_id", "id", "timestamp", "state", "city")


def _resolve_folder(spark: SparkSession, folder: Folder) -> str:
    return folder or scratch_folder(spark, "stream")


def _log(spark: SparkSession, data_dir: str) -> FolderLog:
    return FolderLog(spark, table_path(data_dir, "topic_messages"))


def _stream_decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_events(
        _log(spark, data_dir).subscribe(messages.ALL_EVENTS_TOPIC)
    )


def _stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_scoring.read_prediction_stream(_log(spark, data_dir))


def _stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(
        spark, table_path(data_dir, "incident_reports"), "incident_reports"
    )


def _event_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str, DataFrame]:
    state_names = load_table(spark, data_dir, "state_names")
    return (
        _stream_reports(spark, data_dir),
        table_path(data_dir, "weather_observations"),
        state_names,
    )


def _materialize_stream(stream: DataFrame, folder: Folder) -> DataFrame:
    return TableSink(stream, _resolve_folder(stream.sparkSession, folder)).catch_up()


def _run_prediction_feed(
    spark: SparkSession, data_dir: str, state: str | None, folder: Folder
) -> live_scoring.PredictionFeed:
    feed = live_scoring.PredictionFeed(
        _log(spark, data_dir), _resolve_folder(spark, folder), state
    )
    if feed.state != state:
        feed.switch(state)
    feed.catch_up()
    return feed


def _publish_and_read(
    spark: SparkSession, data_dir: str, folder: Folder, city: bool
) -> DataFrame:
    folder = _resolve_folder(spark, folder)
    log = FolderLog(spark, f"{folder}/log")
    live_scoring.EventPublishingJob(
        *_event_inputs(spark, data_dir), log, folder, city
    ).catch_up()
    return log.read().withColumnRenamed("message_id", "report_id")


def stamp_reports(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Enrich incident reports with event time fields, rounded coordinates and the state name."""
    enriched_reports = events.add_event_fields(
        _stream_reports(spark, data_dir), load_table(spark, data_dir, "state_names")
    )
    location_columns = ("state", "state_name", "city", *COORDINATE_COLUMNS)
    time_columns = ("hour", "day_of_week", "sunrise_sunset")
    return _materialize_stream(
        enriched_reports.select(
            "report_id",
            "id",
            "timestamp",
            *location_columns,
            *time_columns,
            *ROAD_FLAG_COLUMNS,
        ),
        folder,
    )


def publish_enriched_events(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Publish enriched incident reports and return the messages, one per report and topic."""
    fields = {
        "state_name": "string",
        "weather_condition": "string",
        "is_adverse_weather": "boolean",
    }
    published = messages.decode(
        _publish_and_read(spark, data_dir, folder, city=False), fields
    )
    return published.select(
        "report_id", "topic", "msg_key", *fields, F.col("raw").alias("msg_value")
    )


def publish_city_events(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Publish and return city feed messages, which include the street and the location's last known weather."""
    weather_fields = {
        "temperature": "double",
        "weather_condition": "string",
        "weather_source": "string",
    }
    fields = {**messages.ADDRESS_FIELDS, **weather_fields}
    published = messages.decode(
        _publish_and_read(spark, data_dir, folder, city=True), fields
    )
    return published.select("report_id", "topic", *fields)


def decode_event_stream(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Decode the nationwide topic into typed rows, quarantining malformed messages."""
    sink = TableSink(
        with_outcome(_stream_decoded_events(spark, data_dir)),
        _resolve_folder(spark, folder),
        partition_by=["outcome"],
    )
    return split_by_outcome(sink.catch_up()).accepted.select(
        "message_id", *messages.EVENT_FIELDS, *messages.ADDRESS_FIELDS, "processed_at"
    )


def event_feature_stream(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Compute the 21 model features for each live event that has time fields and coordinates."""
    scorable_events = events.with_month(_stream_decoded_events(spark, data_dir)).where(
        events.is_scorable()
    )
    return _materialize_stream(select_features(scorable_events, "message_id"), folder)


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for the legacy serving formulas, as a batch query over all events so far."""
    return events.serving_feature_skew(
        _log(spark, data_dir).read(messages.ALL_EVENTS_TOPIC)
    )


def score_event_stream(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    models: Folder = None,
    folder: Folder = None,
    settings: ForestParams = ForestParams(),
) -> DataFrame:
    """Score live events and return the published predictions.

    If ``models`` is not set, a random forest is trained first.
    """
    models = models or train_and_save(spark, data_dir, settings)
    folder = _resolve_folder(spark, folder)
    target_log = FolderLog(spark, f"{folder}/log")
    live_scoring.EventScorer(
        _log(spark, data_dir), target_log, models, folder, state
    ).catch_up()
    published = messages.decode_predictions(target_log.read(messages.PREDICTIONS_TOPIC))
    return published.select("message_id", *messages.PREDICTION_FIELDS)


def switch_scoring_state(
    spark: SparkSession,
    data_dir: str,
    since: str = "2024-02-27 00:00:00",
    state: str = "BV",
    at: str = "2024-03-08 00:00:00",
    models: Folder = None,
    folder: Folder = None,
    settings: ForestParams = ForestParams(),
) -> DataFrame:
    """Score the nationwide topic from ``since``, then a state's topic from ``at``, and return the predictions."""
    models = models or train_and_save(spark, data_dir, settings)
    folder = _resolve_folder(spark, folder)
    source_log = _log(spark, data_dir)
    target_log = FolderLog(spark, f"{folder}/log")
    scorer = live_scoring.EventScorer(
        source_log, target_log, models, folder, since=since, resume_as_recorded=True
    )
    scorer.switch(state, at)
    scorer.catch_up()
    published = messages.decode_predictions(
        target_log.read(messages.PREDICTIONS_TOPIC)
    ).drop("topic")
    with_source_topic = published.join(
        source_log.read().select("message_id", "topic"), "message_id"
    )
    return with_source_topic.select(
        "message_id",
        "topic",
        "id",
        "timestamp",
        "state",
        "predicted_severity",
        "probabilities",
    )


def event_dead_letters(
    spark: SparkSession, data_dir: str, state: str | None = None, folder: Folder = None
) -> DataFrame:
    """Return live messages that cannot be decoded or scored, with their rejection reasons."""
    return _materialize_stream(
        events.dead_letters(
            _log(spark, data_dir).subscribe(messages.event_topic(state))
        ),
        folder,
    )


def live_scoring_end_to_end(
    spark: SparkSession,
    data_dir: str,
    models: Folder = None,
    folder: Folder = None,
    settings: ForestParams = ForestParams(),
) -> DataFrame:
    """Run the full scoring pipeline and return each report's prediction and alert level.

    If ``models`` is not set, a random forest is trained first.
    """
    models = models or train_and_save(spark, data_dir, settings)
    folder = _resolve_folder(spark, folder)
    log = FolderLog(spark, f"{folder}/log")
    live_scoring.LiveScoringJob(
        *_event_inputs(spark, data_dir), models, log, folder
    ).catch_up()
    alerts = messages.decode(
        log.read(messages.SEVERITY_ALERTS_TOPIC), {"alert_level": "string"}
    )
    result_columns = ("predicted_severity", "probabilities", "alert_level")
    return (
        messages.decode_predictions(log.read(messages.PREDICTIONS_TOPIC))
        .join(alerts.select("message_id", "alert_level"), "message_id", "left")
        .withColumnsRenamed({"message_id": "report_id", "id": "event_id"})
        .select("report_id", "event_id", "state", "weather_condition", *result_columns)
    )


def live_dashboard_views(
    spark: SparkSession,
    data_dir: str,
    models: Folder = None,
    folder: Folder = None,
    settings: ForestParams = ForestParams(),
) -> DataFrame:
    """The live chain's feed, latest alerts and severity counts, with the number of reports that it scored."""
    models = models or train_and_save(spark, data_dir, settings)
    folder = _resolve_folder(spark, folder)
    log = FolderLog(spark, f"{folder}/log")
    job = live_scoring.LiveScoringJob(
        *_event_inputs(spark, data_dir), models, log, folder
    )
    job.catch_up()
    select_exprs = (
        "position",
        "message_id AS report_id",
        "id AS event_id",
        "state",
        "predicted_severity AS severity",
    )
    feed = job.feed.read().selectExpr("'feed' AS view", *select_exprs)
    alerts = job.feed.alerts().selectExpr("'alerts' AS view", *select_exprs)
    counts = job.feed.severity_counts().selectExpr(
        "'counts' AS view", "severity AS position", "*"
    )
    return (
        feed.union(alerts)
        .withColumn("alert_level", alert_level(F.col("severity")))
        .unionByName(counts.drop("severity_name"), allowMissingColumns=True)
        .withColumn(
            "scored", F.lit(log.read(messages.PREDICTIONS_TOPIC).count()).cast("bigint")
        )
    )


def consume_event_feed(
    spark: SparkSession, data_dir: str, state: str | None = None, folder: Folder = None
) -> DataFrame:
    """The latest 100 events and the latest 50 adverse-weather alerts."""
    consumer = EventConsumer(
        _log(spark, data_dir), _resolve_folder(spark, folder), state
    )
    consumer.catch_up()
    columns = (
        "buffer",
        "position",
        *_IDENTITY_COLUMNS,
        "weather_condition",
        "alert_level",
        "processed_at",
    )
    return consumer.buffers().select(*columns)


def switch_state_subscription(
    spark: SparkSession,
    data_dir: str,
    state: str = "BV",
    at: str = "2024-03-04 00:00:00",
    folder: Folder = None,
) -> DataFrame:
    """Return the messages read by a consumer that switches from the nationwide topic to a state's at time ``at``."""
    consumer = EventConsumer(
        _log(spark, data_dir), _resolve_folder(spark, folder), archive=True
    )
    consumer.switch(state, at)
    consumer.catch_up()
    return consumer.consumed().select("message_id", "topic", "id", "state", "city")


def topic_counts(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Return the running message count per topic."""
    return TopicCounts(
        _log(spark, data_dir).subscribe(), _resolve_folder(spark, folder)
    ).catch_up()


def weather_alert_stream(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Emit a warning for each live event with adverse weather."""
    alerts = events.weather_alerts(_stream_decoded_events(spark, data_dir))
    return _materialize_stream(
        alerts.select(*_IDENTITY_COLUMNS, "weather_condition", "alert_level"), folder
    )


def severity_alert_stream(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Emit an alert for each live prediction with severity 3 or 4."""
    alerts = predictions.severity_alerts(_stream_predictions(spark, data_dir))
    return _materialize_stream(
        alerts.select(
            *_IDENTITY_COLUMNS, *COORDINATE_COLUMNS, "predicted_severity", "alert_level"
        ),
        folder,
    )


def state_prediction_stream(
    spark: SparkSession, data_dir: str, state: str | None = "BV", folder: Folder = None
) -> DataFrame:
    """Return live predictions for one state, or for all states if ``state`` is None."""
    feed = predictions.filter_feed(_stream_predictions(spark, data_dir), state)
    return _materialize_stream(
        feed.select(
            "message_id", "id", "timestamp", "place", "street", "predicted_severity"
        ),
        folder,
    )


def live_prediction_feed(
    spark: SparkSession, data_dir: str, state: str | None = None, folder: Folder = None
) -> DataFrame:
    """Return the latest 50 predictions for display on a map."""
    return _run_prediction_feed(spark, data_dir, state, folder).read()


def live_severity_counts(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Count the latest 50 predictions by severity level."""
    return _run_prediction_feed(spark, data_dir, None, folder).severity_counts()


def switch_prediction_feed(
    spark: SparkSession,
    data_dir: str,
    switches: Sequence[tuple[str | None, str]] = FEED_SWITCHES,
    folder: Folder = None,
) -> DataFrame:
    """Return a snapshot of the feed before each subscription switch and at the end of the run.

    An empty feed is represented by a single row at position 0.
    """
    feed = live_scoring.PredictionFeed(
        _log(spark, data_dir), _resolve_folder(spark, folder)
    )
    for state, switch_time in switches:
        feed.switch(state, switch_time)
    feed.catch_up()
    columns = ("message_id", "id", "timestamp", "state", "predicted_severity")

    def read_feed_snapshot(subscription_index: int) -> DataFrame:
        entries = feed.read(subscription_index).agg(
            F.collect_list(F.struct("position", *columns)).alias("entries")
        )
        return entries.select(
            F.lit(subscription_index + 1).alias("period"),
            F.lit(feed.subscriptions[subscription_index].state)
            .cast("string")
            .alias("current_state"),
            F.size("entries").alias("feed_size"),
            F.inline_outer("entries"),
        )

    snapshots = reduce(
        DataFrame.union, map(read_feed_snapshot, range(len(feed.subscriptions)))
    )
    return snapshots.fillna(0, "position").select(
        "period", "position", "current_state", "feed_size", *columns
    )


def latest_severity_alerts(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Return the ten most recent severity alerts."""
    alerts = predictions.severity_alerts(_stream_predictions(spark, data_dir))
    alert_stream = alerts.select(
        *_IDENTITY_COLUMNS, "predicted_severity", "alert_level", "arrival"
    )
    return (
        RecentBuffer(
            alert_stream, _resolve_folder(spark, folder), live_scoring.MAX_FEED_ALERTS
        )
        .catch_up()
        .drop("buffer_size")
    )


def recent_predictions_by_state(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Return the latest 50 predictions for each state."""
    detail_columns = ("id", "timestamp", "predicted_severity")
    prediction_stream = _stream_predictions(spark, data_dir).select(
        "message_id", "state", *detail_columns, "arrival"
    )
    buffers = RecentBuffer(
        prediction_stream,
        _resolve_folder(spark, folder),
        live_scoring.FEED_SIZE,
        per=["state"],
    )
    return buffers.catch_up().select(
        "message_id", "state", "position", "buffer_size", *detail_columns
    )
