"""Follow an event topic, keeping its latest events and weather alerts on show."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.operators import messages
from roadrisk.streaming.chain import Stage
from roadrisk.streaming.logs import MessageLog
from roadrisk.streaming.sinks import TableSink
from roadrisk.streaming.subscriptions import StartTime, Subscriber
from roadrisk.streaming.views import RecentBuffer

MAX_RECENT_EVENTS = 100
MAX_RECENT_ALERTS = 50


class EventConsumer(Subscriber):
    """Consume events for all states or a single state. If ``archive`` is set, also persist every consumed event."""

    def __init__(
        self,
        log: MessageLog,
        folder: str,
        state: str | None = None,
        archive: bool = False,
        since: StartTime | None = None,
    ):
        super().__init__(log, folder, state, since)
        self._archives = archive

    @property
    def topic(self) -> str:
        """The currently subscribed topic."""
        return messages.event_topic(self.state)

    def _events(self, subscription_id: int) -> DataFrame:
        return messages.drop_malformed(
            messages.decode_events(self._messages(subscription_id))
        )

    def _buffer(self) -> RecentBuffer:
        """Return the current subscription's buffers. Switching subscriptions starts with empty buffers."""
        buffer_names = F.when(
            F.col("is_adverse_weather"), F.lit(["events", "alerts"])
        ).otherwise(F.lit(["events"]))
        entries = self._events(self.current).withColumn(
            "buffer", F.explode(buffer_names)
        )
        return RecentBuffer(
            entries,
            f"{self._folder}/{self.current}/recent",
            MAX_RECENT_EVENTS,
            per=["buffer"],
        )

    def _archive(self, subscription_id: int) -> TableSink:
        return TableSink(
            self._events(subscription_id), f"{self._folder}/{subscription_id}/archive"
        )

    def _stages(self, subscription_id: int) -> list[Stage]:
        stages = [self._archive(subscription_id).start] if self._archives else []
        return (
            [*stages, self._buffer().start]
            if subscription_id == self.current
            else stages
        )

    def buffers(self) -> DataFrame:
        """The latest events (``buffer`` 'events') and adverse-weather alerts ('alerts'), by ``position``."""
        is_alert = F.col("buffer") == "alerts"
        return (
            self._buffer()
            .read()
            .where(~is_alert | (F.col("position") <= MAX_RECENT_ALERTS))
            .withColumn("alert_level", F.when(is_alert, "WARNING"))
            .drop("buffer_size")
        )

    def consumed(self) -> DataFrame:
        """Return the archived events from all subscriptions."""
        if not self._archives:
            raise ValueError("This consumer keeps no archive")
        return reduce(
            DataFrame.unionByName,
            (
                self._archive(subscription_id).read()
                for subscription_id in range(self.current + 1)
            ),
        )
