"""Streaming sinks and helpers for starting queries.

Each query has its own folder on shared storage for its checkpoint and output. When restarted with the
same folder, it resumes from the checkpoint. With a trigger ``interval`` such as '1 second' it runs until
stopped; without one it processes all available data and terminates.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadrisk.sources.tables import empty_table, write_files
from roadrisk.sources.versions import VersionedFolder

# Number of live view versions to retain for reads that are still in progress.
RETAINED_VERSIONS = 30


def checkpoint_folder(folder: str) -> str:
    """Return the checkpoint location of the query that owns ``folder``."""
    return f"{folder}/checkpoint"


def _build_stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_folder(folder))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch. The last batch is replayed after a failure."""
    return (
        _build_stream_writer(stream, folder, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


class Sink(ABC):
    """Base class for streaming sinks. Output can be read at any time, including while the query is running."""

    def __init__(self, stream: DataFrame, folder: str):
        self.stream = stream
        self.folder = folder
        self.spark = stream.sparkSession

    @abstractmethod
    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result of :meth:`read`."""
        self.start().awaitTermination()
        return self.read()


class TableSink(Sink):
    """Appends every row exactly once to the Parquet table ``<folder>/rows``."""

    def __init__(
        self, stream: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(stream, folder)
        self._partition_by = list(partition_by)

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = _build_stream_writer(self.stream, self.folder, interval)
        return writer.start(
            f"{self.folder}/rows", "parquet", partitionBy=self._partition_by
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(f"{self.folder}/rows")


class LiveView(Sink):
    """A small table in ``<folder>/rows`` that is fully replaced after each micro-batch."""

    def __init__(self, stream: DataFrame, folder: str):
        super().__init__(stream, folder)
        self._versions = VersionedFolder(
            self.spark, f"{folder}/rows", keep=RETAINED_VERSIONS
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the view's contents with ``df``."""
        with self._versions.new_version() as version:
            write_files(df, version)

    def read(self) -> DataFrame:
        version = self._versions.current()
        if version is None:
            return empty_table(self.spark, self.stream.schema)
        return self.spark.read.schema(self.stream.schema).parquet(version)
