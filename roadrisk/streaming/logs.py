"""Publish/subscribe message logs backed by Parquet files or Kafka."""

import re
import uuid
from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrisk.operators.messages import TOPIC_PREFIX
from roadrisk.schemas import TABLE_SCHEMAS, to_schema_ddl, to_struct_ddl
from roadrisk.sources import filesystem
from roadrisk.sources.tables import empty_table, write_files
from roadrisk.streaming.sinks import checkpoint_folder, start_foreach_batch

# A message's ingestion time, its source batch or partition, and its position within that batch or partition.
_ARRIVAL_FIELDS = {
    "micros": "bigint",
    "lane": "string",
    "number": "bigint",
    "serial": "bigint",
}
_LOG_SCHEMA = to_schema_ddl(
    {**TABLE_SCHEMAS["topic_messages"], "arrival": to_struct_ddl(_ARRIVAL_FIELDS)}
)

# Each topic's subfolder is named '@=<topic>', with unsafe characters replaced by underscores.
_TOPIC_FOLDER_PREFIX = "@"
_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9-]"


def _build_arrival_struct(*values: Column | str | int) -> Column:
    return F.struct(
        *(
            F.lit(v).cast(dtype).alias(name)
            for v, (name, dtype) in zip(values, _ARRIVAL_FIELDS.items())
        )
    )


class MessageLog(Protocol):
    """A log of messages with ``message_id``, ``topic``, ``received_at``, ``msg_key``, ``msg_value`` and ``arrival``.

    ``message_id`` is set by the producer to trace a message to its origin, so it is not unique across producers.
    ``arrival`` is assigned by the log. It is unique within a topic and sorts in arrival order.
    """

    spark: SparkSession

    def create(self) -> None:
        """Initialize the log so it can be subscribed to before anything is published."""

    def subscribe(self, topic: str | None = None) -> DataFrame:
        """Return a stream of messages from ``topic``, or from all topics if it is ``None``."""

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Append messages and assign their ``arrival``. ``batch_name`` must uniquely identify the batch."""


class FolderLog:
    """A Parquet-backed message log with exactly-once publishing from any number of producers.

    Each topic has its own subfolder, so subscribers neither list nor are triggered by other topics' files. Message
    files placed directly in the log folder are also read and treated as having arrived first, in message id order.
    Batches are written to a hidden staging folder and then renamed, so the storage must rename folders atomically.
    ``files_per_batch`` rate-limits subscribers that are processing a backlog.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.path = path
        self._pace = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}

    def create(self) -> None:
        filesystem.make_folder(self.spark, self.path)

    def _files(self, topic: str | None) -> str:
        filesystem.require_exists(self.spark, self.path)
        if topic is None or filesystem.is_file(self.spark, self.path):
            return self.path
        return f"{self.path}/{{[!{_TOPIC_FOLDER_PREFIX}_.]*,{_TOPIC_FOLDER_PREFIX}={re.sub(_UNSAFE_CHARS_PATTERN, '_', topic)}}}"

    def subscribe(self, topic: str | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(_LOG_SCHEMA).options(
            recursiveFileLookup=True, **self._pace
        )
        return _filter_by_topic(reader.parquet(self._files(topic)), topic)

    def read(self, topic: str | None = None) -> DataFrame:
        """Return the messages published so far to ``topic``, or to all topics if it is ``None``."""
        path_glob = self._files(topic)
        if not filesystem.glob_exists(self.spark, path_glob):
            return empty_table(self.spark, _LOG_SCHEMA)
        return _filter_by_topic(
            self.spark.read.schema(_LOG_SCHEMA).parquet(
                path_glob, recursiveFileLookup=True
            ),
            topic,
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        now = F.unix_micros(F.current_timestamp())
        metadata_cols = {
            "received_at": F.localtimestamp(),
            "arrival": _build_arrival_struct(
                now, batch_name, F.col("message_id"), F.monotonically_increasing_id()
            ),
            _TOPIC_FOLDER_PREFIX: F.regexp_replace("topic", _UNSAFE_CHARS_PATTERN, "_"),
        }
        staging = filesystem.ManagedFolder(
            self.spark, f"{self.path}/_unpublished/{uuid.uuid4().hex}"
        )
        write_files(
            messages.withColumns(metadata_cols),
            staging.path,
            partition_by=[_TOPIC_FOLDER_PREFIX],
        )
        for topic_folder in filesystem.list_names(
            self.spark, staging.path, f"{_TOPIC_FOLDER_PREFIX}=*"
        ):
            # Skip topics that already have this batch, so replays are idempotent.
            if not filesystem.exists(
                self.spark, f"{self.path}/{topic_folder}/{batch_name}"
            ):
                filesystem.make_folder(self.spark, f"{self.path}/{topic_folder}")
                staging.move_out(
                    topic_folder, f"{self.path}/{topic_folder}/{batch_name}"
                )
        staging.remove()


def _filter_by_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    messages = messages.withColumn(
        "arrival",
        F.coalesce("arrival", _build_arrival_struct(0, "", F.col("message_id"), 0)),
    )
    return messages if topic is None else messages.where(F.col("topic") == topic)


class KafkaLog:
    """A Kafka-backed message log. ``options`` are passed to Spark's Kafka connector package.

    New subscribers start at the latest offset. Delivery is at-least-once: a batch replayed after a failure
    is republished with the same message ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def create(self) -> None:
        """No-op: topics are created by the broker or its administrators."""

    def subscribe(self, topic: str | None = None) -> DataFrame:
        topics = (
            {"subscribe": topic} if topic else {"subscribePattern": f"{TOPIC_PREFIX}.*"}
        )
        return from_kafka(
            self.spark.readStream.load(
                format="kafka", includeHeaders=True, **topics, **self._options
            )
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        to_kafka(messages).write.save(format="kafka", **self._options)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, storing ``message_id`` in a header."""
    header = F.struct(
        F.lit("message_id").alias("key"),
        F.col("message_id").cast("string").cast("binary").alias("value"),
    )
    return messages.select(
        "topic",
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(header).alias("headers"),
    )


def from_kafka(kafka_records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    ``arrival`` sorts by timestamp, partition and offset. Without a ``message_id`` header, the offset is the id.
    """
    header = F.get(F.filter("headers", lambda entry: entry["key"] == "message_id"), 0)[
        "value"
    ]
    return kafka_records.select(
        F.coalesce(header.cast("string").try_cast("bigint"), "offset").alias(
            "message_id"
        ),
        "topic",
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        _build_arrival_struct(
            F.unix_micros("timestamp"), F.col("partition"), F.col("offset"), 0
        ).alias("arrival"),
    )


def _get_producer_name(spark: SparkSession, folder: str) -> str:
    """Get or create a producer name tied to the checkpoint, since batch ids restart with a new checkpoint."""
    path = f"{checkpoint_folder(folder)}/producer"
    if not filesystem.list_names(spark, path):
        filesystem.make_folder(spark, f"{path}/{uuid.uuid4().hex}")
    return filesystem.list_names(spark, path)[0]


def start_producer(
    stream: DataFrame,
    log: MessageLog,
    folder: str,
    interval: str | None = None,
    to_messages: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Publish a stream to ``log``, converting each micro-batch with ``to_messages`` if given."""
    log.create()
    producer_name = _get_producer_name(log.spark, folder)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = f"{producer_name}-{batch_id:010d}"
        if to_messages is None:
            log.publish(batch, batch_name)
            return
        # to_messages may read the batch several times. Stage it as files instead of caching it: Spark does not reuse
        # a shuffle that reads a cached table, and would recompute everything upstream of that shuffle for each use.
        staging = filesystem.ManagedFolder(
            log.spark, f"{folder}/_batches/{uuid.uuid4().hex}"
        )
        try:
            write_files(batch, staging.path)
            log.publish(
                to_messages(
                    batch.sparkSession.read.schema(batch.schema).parquet(staging.path)
                ),
                batch_name,
            )
        finally:
            staging.remove()

    return start_foreach_batch(stream, publish_batch, folder, interval)
