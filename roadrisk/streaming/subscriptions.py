"""Streaming jobs that subscribe to messages for one state or all states, and can switch at runtime."""

from abc import ABC, abstractmethod
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrisk.operators.messages import event_topic
from roadrisk.sources.documents import read_json, write_json
from roadrisk.sources.versions import VersionedFolder
from roadrisk.streaming.chain import JobChain, Stage
from roadrisk.streaming.logs import MessageLog
from roadrisk.workspace import run_concurrently

NOW = "now"

StartTime = datetime | str


class Subscription(NamedTuple):
    """A subscription to one state or all states, active from arrival time ``since`` until the next one starts."""

    state: str | None
    since: str | None


class Subscriber(ABC):
    """Splits a log by arrival time into subscriptions, each with its own streaming queries and checkpoints.

    Subscription time ranges are contiguous and do not overlap, so a switch never skips or replays messages. The
    history is persisted in ``folder``. ``state`` and ``since`` (a timestamp or ``NOW``; defaults to the start
    of the log) only configure the initial subscription. After a restart, the job resumes from the latest one.
    """

    def __init__(
        self,
        log: MessageLog,
        folder: str,
        state: str | None = None,
        since: StartTime | None = None,
    ):
        self._log = log
        self._folder = folder
        self._running = JobChain()
        self._interval: str | None = None
        self._record = VersionedFolder(log.spark, f"{folder}/subscriptions")
        self.subscriptions: list[Subscription] = []
        if version_path := self._record.current():
            history = read_json(log.spark, f"{version_path}/history.json")[
                "subscriptions"
            ]
            self.subscriptions = [Subscription(*entry) for entry in history]
        else:
            self._subscribe(Subscription(state, since and self._as_text(since)))

    @property
    def state(self) -> str | None:
        """The currently subscribed state, or ``None`` for all states."""
        return self.subscriptions[-1].state

    @property
    def current(self) -> int:
        """The zero-based index of the latest subscription."""
        return len(self.subscriptions) - 1

    @property
    def queries(self) -> list[StreamingQuery]:
        """The active streaming queries."""
        return self._running.queries

    @abstractmethod
    def _stages(self, index: int) -> list[Stage]:
        """Return the streaming stages that process one subscription's messages."""

    def _follows(self, state: str | None) -> bool:
        """Return whether switching to ``state`` would be a no-op."""
        return event_topic(state) == event_topic(self.state)

    def _messages(self, index: int, topic: str | None = None) -> DataFrame:
        """Stream the messages in a subscription's time range from ``topic`` (default: its state's event topic)."""
        subscription, *later_subscriptions = self.subscriptions[index:]
        messages_df = self._log.subscribe(topic or event_topic(subscription.state))
        if subscription.since:
            messages_df = messages_df.where(
                F.col("received_at") >= F.lit(subscription.since).cast("timestamp_ntz")
            )
        if later_subscriptions:
            messages_df = messages_df.where(
                F.col("received_at")
                < F.lit(later_subscriptions[0].since).cast("timestamp_ntz")
            )
        return messages_df

    def _as_text(self, start_time: StartTime) -> str:
        timestamp_col = (
            F.localtimestamp()
            if start_time == NOW
            else F.lit(str(start_time)).cast("timestamp_ntz")
        )
        return (
            self._log.spark.range(1, numPartitions=1)
            .select(timestamp_col.cast("string"))
            .first()[0]
        )

    def _subscribe(self, subscription: Subscription) -> None:
        history = [*self.subscriptions, subscription]
        with self._record.new_version() as version_path:
            write_json(
                self._log.spark,
                f"{version_path}/history.json",
                {"subscriptions": history},
            )
        self.subscriptions = history

    def _finish(self, indices: range) -> None:
        stages = [stage for index in indices for stage in self._stages(index)]
        run_concurrently(
            self._log.spark, lambda stage: stage(None).awaitTermination(), stages
        )

    def catch_up(self) -> None:
        """Process all available messages."""
        self._finish(range(len(self.subscriptions)))

    def start(self, interval: str) -> None:
        """Drain the backlog of earlier subscriptions, then run the current one until :meth:`stop`.

        The previous subscription also keeps running, to pick up messages that were in flight during the switch.
        """
        indices = range(len(self.subscriptions))
        self._finish(indices[:-2])
        self._running = JobChain(
            *(stage for index in indices[-2:] for stage in self._stages(index))
        )
        self._running.start(interval)
        self._interval = interval

    def wait(self) -> None:
        """Block until the running job fails or is stopped."""
        self._running.wait()

    def stop(self) -> None:
        """Stop the streaming queries. Their output remains readable."""
        self._running.stop()
        self._interval = None

    def switch(self, state: str | None, at: StartTime = NOW) -> None:
        """Subscribe to another state, or all states, for messages arriving at or after ``at``.

        Requires that no message after ``at`` has been processed yet. Repeating a recorded switch is a no-op.
        """
        new_subscription = Subscription(state, self._as_text(at))
        interval = self._interval
        if new_subscription in self.subscriptions or self._follows(state):
            return
        if new_subscription.since < (self.subscriptions[-1].since or ""):
            raise ValueError(
                f"A switch at {new_subscription.since} would precede the current subscription"
            )
        self.stop()
        self._subscribe(new_subscription)
        if interval:
            self.start(interval)
