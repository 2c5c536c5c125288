"""Parquet and Kafka backends for publishing and consuming messages.

Both accept *records* with ``channel``, ``topic``, ``published_at``, ``msg_key``, ``msg_value``, ``post_hash``, and the
originating ``response_id`` and ``position``. Both give consumers the message columns plus ``source``, the file or
partition the message was read from. Rejected input goes to a dead-letter channel in the same write, which keeps
accepted and rejected records in sync.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.schemas import MESSAGE_COLUMNS, ColumnTypes, to_ddl
from postlake.sources import files
from postlake.sources.partitions import PartitionedDataset

# Dead-letter channel. Keys are rejection reasons, and values are the invalid response bodies or hits.
REJECTED_CHANNEL = "listings.rejected"

# Process a large backlog in micro-batches of this size, so that a failure only requires reprocessing one batch.
_BATCH_BYTES = 256 * 2**30

# Offset layout, from high to low bits: publish sequence number, task index, record index within the task.
_TASK_BITS, _RECORD_BITS = 15, 27

_STORED_COLUMNS = {
    **MESSAGE_COLUMNS,
    "response_id": "bigint",
    "position": "int",
    "channel": "string",
}


def to_channel_name(topic: Column) -> Column:
    """Convert a keyword to a directory or Kafka topic name.

    Keywords may be empty, very long, or differ only in case or whitespace. Unsafe ones are sanitized and suffixed with
    a hash. The original keyword is always included in the message.
    """
    sanitized = F.left(F.regexp_replace(topic, "[^A-Za-z0-9_-]", "_"), F.lit(64))
    return F.when(topic.rlike(r"\A[a-z0-9_-]{1,64}\z"), topic).otherwise(
        F.concat(sanitized, F.lit("."), F.md5(topic))
    )


def read_parquet_stream(
    spark: SparkSession, path: str, columns: ColumnTypes, **options: object
) -> DataFrame:
    """Stream the Parquet files that appear at ``path``, regardless of file age."""
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", _BATCH_BYTES)
    options.setdefault("maxFileAge", "36500d")
    if files.is_file(spark, path):
        # The streaming file source needs a directory or glob, so use a glob that matches only this file.
        directory, file_name = files.escape_glob(
            files.qualify_path(spark, path)
        ).rsplit("/", 1)
        path = f"{directory}/{{{file_name}}}"
    return spark.readStream.schema(to_ddl(columns)).options(**options).parquet(path)


def read_message_stream(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read archived messages as a stream. Options such as ``maxBytesPerTrigger`` limit the micro-batch size."""
    return read_parquet_stream(spark, path, MESSAGE_COLUMNS, **options).withColumn(
        "source", F.col("_metadata.file_name")
    )


def _assign_offsets(records_df: DataFrame, sequence_number: int) -> DataFrame:
    """Assign offsets in row order, above all previously published offsets. Each task numbers its rows independently."""
    task_index = F.shiftright("msg_offset", 33)
    record_index = F.col("msg_offset") % 2**33
    offset = (
        F.lit(sequence_number << (_TASK_BITS + _RECORD_BITS))
        + F.shiftleft(task_index, _RECORD_BITS)
        + record_index
    )
    in_range = (task_index < 2**_TASK_BITS) & (record_index < 2**_RECORD_BITS)
    validated = F.when(in_range, offset).otherwise(
        F.raise_error("too many tasks, or records in a task, to number them")
    )
    return records_df.withColumn(
        "msg_offset", F.monotonically_increasing_id()
    ).withColumn("msg_offset", validated)


@dataclass(frozen=True)
class TopicFolder:
    """Topics stored as Parquet directories, for a single publisher. Readers see each message exactly once."""

    spark: SparkSession
    path: str

    @property
    def _messages(self) -> str:
        return f"{self.path}/messages"

    @property
    def _folder(self) -> PartitionedDataset:
        return PartitionedDataset(self.spark, self._messages, _STORED_COLUMNS)

    def prepare(self) -> None:
        """Create the directory if it is missing, and recover any interrupted publish."""
        self._folder.prepare()

    def publish(self, records_df: DataFrame, name: str) -> None:
        """Append records to their channels, once per ``name``. Offsets are unique and increase in input order."""
        self._folder.add(
            name, lambda sequence_number: _assign_offsets(records_df, sequence_number)
        )

    def stream(self, **options: object) -> DataFrame:
        """Read all topics as a stream."""
        stored_df = read_parquet_stream(
            self.spark,
            self._messages,
            MESSAGE_COLUMNS,
            recursiveFileLookup=True,
            **options,
        )
        published_df = stored_df.filter(
            ~F.col("_metadata.file_path").contains(f"/channel={REJECTED_CHANNEL}/")
        )
        return published_df.select(
            *MESSAGE_COLUMNS, F.col("_metadata.file_name").alias("source")
        )

    def read(self) -> DataFrame:
        """Return all published messages with their originating response ID and position."""
        return (
            self._folder.read()
            .filter(F.col("channel") != REJECTED_CHANNEL)
            .drop("channel")
        )

    def rejects(self) -> DataFrame:
        """Return all rejected response bodies and hits."""
        rejected_df = self._folder.read().filter(F.col("channel") == REJECTED_CHANNEL)
        reason = F.col("msg_key").alias("reason")
        payload = F.col("msg_value").alias("payload")
        return rejected_df.select("response_id", "position", "topic", reason, payload)

    def delivery_report(self) -> DataFrame:
        """Count ``delivered`` messages and ``rejected`` bodies and hits per topic."""
        is_rejected = F.col("channel") == REJECTED_CHANNEL
        by_topic = self._folder.read().groupBy("topic")
        return by_topic.agg(
            F.count_if(~is_rejected).alias("delivered"),
            F.count_if(is_rejected).alias("rejected"),
        )


def to_kafka(records_df: DataFrame, partitions: int, prefix: str = "") -> DataFrame:
    """Convert records to Spark's Kafka sink schema, storing extra fields in headers.

    All messages share one key, so partition by post hash. This spreads a hot topic and keeps each post in one partition.
    """
    headers = {
        "topic": F.col("topic"),
        "published_at": F.unix_micros("published_at"),
        "response_id": F.col("response_id"),
        "position": F.col("position"),
    }
    header_structs = (
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in headers.items()
    )
    return records_df.select(
        F.concat(F.lit(prefix), "channel").alias("topic"),
        F.pmod("post_hash", F.lit(partitions)).cast("int").alias("partition"),
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(*header_structs).alias("headers"),
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages, falling back to Kafka's topic and timestamp if headers are missing."""

    def get_header(name: str) -> Column:
        return F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
            "value"
        ].cast("string")

    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.coalesce(get_header("topic"), "topic").alias("topic"),
        F.coalesce(
            F.timestamp_micros(get_header("published_at").try_cast("bigint")),
            "timestamp",
        ).alias("published_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.concat_ws("-", "topic", "partition").alias("source"),
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster with topic auto-creation enabled. Requires Spark's Kafka connector on the classpath.

    Delivery is at least once: a retried batch may produce duplicates with identical headers. A publisher checkpoints
    under ``path`` and requires ``partitions`` to be set to the cluster's number of partitions per topic.
    """

    spark: SparkSession
    servers: str
    path: str
    partitions: int | None = None
    prefix: str = ""
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def pattern(self) -> str:
        """The regex matching Kafka topics that contain posts."""
        return f"{re.escape(self.prefix)}(?!{re.escape(REJECTED_CHANNEL)}$).+"

    def _connection(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            **self.options,
        }

    def prepare(self) -> None:
        if not self.partitions:
            raise ValueError(
                "publishing to Kafka needs the number of partitions per topic"
            )

    def publish(self, records_df: DataFrame, name: str) -> None:
        """Publish records to their channels. All records for a post are sent by one task, oldest first."""
        sorted_df = records_df.repartition("post_hash").sortWithinPartitions(
            "published_at", "response_id", "position"
        )
        writer = to_kafka(sorted_df, self.partitions, self.prefix).write.format("kafka")
        writer.options(**self._connection()).save()

    def stream(self, **options: object) -> DataFrame:
        """Stream all topics under the prefix, starting from the earliest offsets."""
        settings = {
            "subscribePattern": self.pattern,
            "startingOffsets": "earliest",
            **self._connection(),
            **options,
        }
        return from_kafka(
            self.spark.readStream.format("kafka").options(**settings).load()
        )
