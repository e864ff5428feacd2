"""Live views of a stream: latest rows, latest weather observations, and running counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrisk.operators.ranking import top_k
from roadrisk.operators.weather import WeatherLookup, latest_observations
from roadrisk.streaming.sinks import LiveView, start_foreach_batch


class RecentBuffer(LiveView):
    """The latest ``size`` messages, overall or ``per`` group. The stream must include the ``arrival`` column.

    Rows are ranked by ``newest_by`` in descending order, which defaults to arrival order.

    Keyed state would shuffle every row and route a hot key through a single task. Instead, each task first
    reduces its partition to the top ``size`` rows per group, and only those are merged with the stored rows.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        size: int,
        per: Sequence[str] = (),
        newest_by: str = "arrival",
    ):
        super().__init__(stream, folder)
        self._order = [F.desc(name) for name in dict.fromkeys([newest_by, "arrival"])]
        self._size = size
        self._per = list(per)

    def _latest(self, df: DataFrame) -> DataFrame:
        return top_k(df, self._order, self._size, self._per, rank="position")

    def add(self, batch_df: DataFrame) -> None:
        """Merge a batch into the buffer. This operation is idempotent."""
        candidates_df = (
            self._latest(batch_df).drop("position").unionByName(super().read())
        )
        deduplicated_df = candidates_df.dropDuplicates([*self._per, "arrival"])
        self.replace(self._latest(deduplicated_df).drop("position"))

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            self.stream, lambda batch_df, _: self.add(batch_df), self.folder, interval
        )

    def read(self) -> DataFrame:
        """Return the buffered rows with their ``position`` (1 is the latest) and their group's ``buffer_size``."""
        size = F.count("*").over(Window.partitionBy(*self._per))
        return (
            self._latest(super().read())
            .withColumn("buffer_size", size.cast("int"))
            .drop("arrival")
        )


class LatestWeather(LiveView):
    """The latest valid observation per grid cell, updated incrementally so each input file is read only once."""

    def __init__(self, observations_df: DataFrame, folder: str, lookup: WeatherLookup):
        super().__init__(observations_df, folder)
        self._lookup = lookup

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self.replace(
            latest_observations(batch_df.unionByName(self.read()), self._lookup)
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(self.stream, self._add, self.folder, interval)


class TopicCounts(LiveView):
    """The running message count and maximum ``message_id`` per topic."""

    def __init__(self, messages_df: DataFrame, folder: str):
        counts_df = messages_df.groupBy("topic").agg(
            F.count("*").alias("messages"), F.max("message_id").alias("last_message_id")
        )
        super().__init__(counts_df, folder)

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            self.stream,
            lambda df, _: self.replace(df),
            self.folder,
            interval,
            "complete",
        )
