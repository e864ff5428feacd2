"""Streaming pipeline that enriches incident reports into events and scores them to produce predictions and alerts."""

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.severity import alert_level
from roadrisk.ml.store import load_model
from roadrisk.operators import messages
from roadrisk.operators.events import build_events, route_events
from roadrisk.operators.predictions import (
    filter_feed,
    score_messages,
    severity_alerts,
    severity_counts,
)
from roadrisk.operators.weather import (
    FRESH_NEARBY,
    LAST_KNOWN,
    last_known_observations,
    prune_observations,
)
from roadrisk.schemas import TABLE_SCHEMAS, to_schema_ddl
from roadrisk.sources.tables import read_table, stream_table
from roadrisk.sources.versions import VersionedFolder, get_version_name
from roadrisk.streaming.chain import JobChain, Stage
from roadrisk.streaming.logs import MessageLog, start_producer
from roadrisk.streaming.subscriptions import StartTime, Subscriber
from roadrisk.streaming.views import LatestWeather, RecentBuffer, TopicCounts

FEED_SIZE = 50
MAX_FEED_ALERTS = 10

_FEED_COLUMNS = (
    "message_id",
    "id",
    "timestamp",
    "state",
    "place",
    "latitude",
    "longitude",
    "weather_condition",
    "temperature",
    "predicted_severity",
)


def build_event_publisher(
    reports: DataFrame,
    weather: str,
    state_names: DataFrame,
    log: MessageLog,
    folder: str,
    city: bool = False,
) -> Stage:
    """Build the stage that enriches a stream of reports and publishes them as events.

    ``weather`` is the path to the observations, which are re-read on every micro-batch to pick up new data.
    With ``city``, events include neighborhood and street and use the last known weather for the location.
    In both modes, historical observations are read only for late-arriving reports.
    """
    spark = reports.sparkSession
    lookup = LAST_KNOWN if city else FRESH_NEARBY

    @cache
    def get_latest_weather(source: str) -> LatestWeather:
        observations = stream_table(spark, source, "weather_observations")
        return LatestWeather(
            observations, f"{folder}/latest-weather/{get_version_name(source)}", lookup
        )

    def to_messages(batch: DataFrame) -> DataFrame:
        history = read_table(
            batch.sparkSession,
            weather,
            to_schema_ddl(TABLE_SCHEMAS["weather_observations"]),
        )
        if city:
            latest = get_latest_weather(
                VersionedFolder(spark, weather).current() or weather
            ).catch_up()
            observations = last_known_observations(batch, latest, history, lookup)
        else:
            observations = prune_observations(batch, history, lookup)
        return route_events(
            build_events(batch, observations, state_names, lookup), with_address=city
        )

    return partial(
        start_producer, reports, log, f"{folder}/publisher", to_messages=to_messages
    )


class EventScorer(Subscriber):
    """Subscriber that scores events for one state, or all states, with the model saved in ``models``.

    Predictions, alerts and dead letters are published to their topics in ``target``. Resuming from ``folder``
    with a different ``state`` switches the subscription from that point on, unless ``resume_as_recorded`` is set.
    """

    def __init__(
        self,
        source: MessageLog,
        target: MessageLog,
        models: str,
        folder: str,
        state: str | None = None,
        since: StartTime | None = None,
        resume_as_recorded: bool = False,
    ):
        self._model = load_model(source.spark, models)
        self._target = target
        super().__init__(source, f"{folder}/scorer", state, since)
        if not resume_as_recorded and not self._follows(state):
            self.switch(state)

    def _stages(self, subscription_id: int) -> list[Stage]:
        results = score_messages(self._messages(subscription_id), self._model)
        return [
            partial(
                start_producer,
                results,
                self._target,
                f"{self._folder}/{subscription_id}",
            )
        ]


def read_prediction_stream(log: MessageLog) -> DataFrame:
    """Return the stream of decoded predictions, dropping malformed messages."""
    return messages.drop_malformed(
        messages.decode_predictions(log.subscribe(messages.PREDICTIONS_TOPIC))
    )


class PredictionFeed(Subscriber):
    """The dashboard's views of one state's predictions, or of all: the feed, its counts and the latest alerts.

    They change together with each batch, and can be read at any time. Every switch empties them, even one to
    the current state. Latest means last to arrive, or with ``newest_by`` highest in that column.
    """

    def __init__(
        self,
        log: MessageLog,
        folder: str,
        state: str | None = None,
        size: int = FEED_SIZE,
        newest_by: str = "arrival",
    ):
        super().__init__(log, f"{folder}/feed", state)
        self._size = size
        self._newest_by = newest_by
        self._buffer = cache(self._make_buffer)

    def _follows(self, state: str | None) -> bool:
        return False

    def _make_buffer(self, subscription_id: int) -> RecentBuffer:
        decoded = messages.decode_predictions(
            self._messages(subscription_id, messages.PREDICTIONS_TOPIC)
        )
        filtered = filter_feed(
            messages.drop_malformed(decoded), self.subscriptions[subscription_id].state
        )
        is_alert = alert_level(F.col("predicted_severity")).isNotNull()
        views = F.when(is_alert, F.lit(["feed", "alerts"])).otherwise(F.lit(["feed"]))
        entries = filtered.select(
            *_FEED_COLUMNS, "arrival", F.explode(views).alias("view")
        )
        return RecentBuffer(
            entries,
            f"{self._folder}/{subscription_id}",
            self._size,
            ["view"],
            self._newest_by,
        )

    def _stages(self, subscription_id: int) -> list[Stage]:
        return [self._buffer(subscription_id).start]

    def _view(self, name: str, subscription_id: int) -> DataFrame:
        return (
            self._buffer(subscription_id)
            .read()
            .where(F.col("view") == name)
            .drop("view")
        )

    def read(self, subscription_id: int | None = None) -> DataFrame:
        """Return the feed ranked by ``position``, or its final snapshot for an earlier ``subscription_id``."""
        return self._view(
            "feed", self.current if subscription_id is None else subscription_id
        )

    def status(self) -> dict:
        """Return the subscribed state and the number of predictions in the feed."""
        return {"current_state": self.state, "feed_size": self.read().count()}

    def severity_counts(self) -> DataFrame:
        """Count the feed's predictions by severity level."""
        return severity_counts(self.read())

    def alerts(self, limit: int = MAX_FEED_ALERTS) -> DataFrame:
        """Return the latest predictions of severity 3 or 4, including any evicted from the feed."""
        latest = self._view("alerts", self.current).where(F.col("position") <= limit)
        return severity_alerts(latest.drop("buffer_size"))


class EventPublishingJob(JobChain):
    """Publish enriched events and maintain running message ``counts`` per topic."""

    def __init__(
        self,
        reports: DataFrame,
        weather: str,
        state_names: DataFrame,
        log: MessageLog,
        folder: str,
        city: bool = False,
    ):
        log.create()
        self.counts = TopicCounts(log.subscribe(), f"{folder}/counts")
        super().__init__(
            build_event_publisher(reports, weather, state_names, log, folder, city),
            self.counts.start,
        )


class LiveScoringJob(JobChain):
    """Publish enriched events, score them and maintain the dashboard views, using a single message log.

    ``feed`` exposes the latest predictions by report id, their severity counts and the latest alerts. Both
    ``feed`` and ``scorer`` can switch to another state while the job is running.
    """

    def __init__(
        self,
        reports: DataFrame,
        weather: str,
        state_names: DataFrame,
        models: str,
        log: MessageLog,
        folder: str,
        city: bool = False,
    ):
        log.create()
        self.scorer = EventScorer(log, log, models, folder, resume_as_recorded=True)
        self.feed = PredictionFeed(log, folder, newest_by="message_id")
        super().__init__(
            build_event_publisher(reports, weather, state_names, log, folder, city),
            self.scorer,
            self.feed,
        )
