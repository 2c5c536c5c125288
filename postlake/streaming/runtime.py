"""The streaming query runner and base classes for topic consumers."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postlake.functions.times import epoch_day, fits_timestamp
from postlake.operators.messages import messages_to_observations, with_parsed_post
from postlake.schemas import MESSAGE_COLUMNS, POST_KEY, ColumnTypes
from postlake.sources.batches import BatchStore, KeyedTable, DeduplicatedLog

logger = logging.getLogger(__name__)

# Schema of the post key as parsed from messages.
MESSAGE_POST_COLUMNS = {
    "topic": "string",
    "url": "string",
    "user_name": "string",
    "ts": "bigint",
}


def run_streams(
    writers: Mapping[str, DataStreamWriter], every: str | None = None
) -> None:
    """Run streams, keyed by checkpoint location, concurrently. If one fails, stop the others and raise its error.

    By default they process the available input and stop. Set ``every`` to a trigger interval such as ``"5 minutes"``
    to keep them running.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = {}
    try:
        for checkpoint, writer in writers.items():
            queries[checkpoint] = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        active_queries = list(queries.values())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for checkpoint, query in queries.items():
            query.stop()
            num_rows = sum(progress.numInputRows for progress in query.recentProgress)
            logger.info(
                "stream at %s stopped; its latest batches read %d rows",
                checkpoint,
                num_rows,
            )


class Consumer(ABC):
    """Base class for message consumers. Output and checkpoints share a root directory and must be kept together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._rejects = BatchStore(spark, f"{root}/rejects", MESSAGE_COLUMNS)

    def run(self, messages: DataFrame, every: str | None = None) -> DataFrame:
        """Consume a message stream from the last checkpoint and return the stored result."""
        run_streams(
            {
                f"{self.root}/checkpoints/{name}": sink
                for name, sink in self.sinks(messages).items()
            },
            every,
        )
        return self.read()

    def reject(self, messages: DataFrame, batch_id: int) -> None:
        """Write a batch's invalid messages to the rejects store."""
        self._rejects.write(
            messages.select(*MESSAGE_COLUMNS).hint("rebalance"), batch_id
        )

    def rejects(self) -> DataFrame:
        """Return all rejected messages in their original form."""
        return self._rejects.read()

    @abstractmethod
    def sinks(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""


class MergingConsumer(Consumer):
    """A consumer that merges each micro-batch into persisted tables.

    Messages may arrive arbitrarily late, so a watermark cannot bound a state store. The tables hold the state instead.
    Each batch is aggregated by key before the merge, which also handles skew from a hot post or author.
    """

    def sinks(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"merge": messages.writeStream.foreachBatch(self.apply)}

    @abstractmethod
    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of messages. Implementations must be idempotent."""

    def dated_sightings(
        self, messages: DataFrame, batch_id: int, *fields: str
    ) -> DataFrame:
        """Return observations with a valid creation time. Reject messages where it is outside the timestamp range."""
        self.reject(
            with_parsed_post(messages, ["ts"]).filter(
                ~fits_timestamp(F.floor("post.TS"))
            ),
            batch_id,
        )
        return messages_to_observations(messages, *fields).filter(
            fits_timestamp(F.col("ts"))
        )

    def post_table(self, name: str, columns: ColumnTypes) -> KeyedTable:
        """Return a table under the root with the given columns, keyed by post and partitioned by creation date."""
        columns = {**MESSAGE_POST_COLUMNS, **columns}
        return KeyedTable(
            self.spark, f"{self.root}/{name}", columns, POST_KEY, epoch_day(F.col("ts"))
        )

    def post_log(
        self, name: str, columns: ColumnTypes, more_keys: Sequence[str] = ()
    ) -> DeduplicatedLog:
        """Like :meth:`post_table`, but append-only and deduplicated on the post key plus ``more_keys``."""
        columns = {**MESSAGE_POST_COLUMNS, **columns}
        keys = (*POST_KEY, *more_keys)
        return DeduplicatedLog(
            self.spark, f"{self.root}/{name}", columns, keys, epoch_day(F.col("ts"))
        )
