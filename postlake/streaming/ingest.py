"""Publishes each hit in the saved search responses to its keyword's topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.numbers import whole_seconds
from postlake.functions.times import utc_day
from postlake.operators.listings import validate_listings
from postlake.operators.messages import MESSAGE_KEY, serialize_post
from postlake.operators.polls import flag_requested_responses
from postlake.schemas import RESPONSE_COLUMNS
from postlake.sources.batches import KeyedTable
from postlake.sources.topics import (
    REJECTED_CHANNEL,
    KafkaTopics,
    TopicFolder,
    to_channel_name,
    read_parquet_stream,
)
from postlake.streaming.runtime import run_streams

# Versions of the held table reserved per micro-batch: one for the batch itself, the rest for changes between batches.
_CHANGES_PER_BATCH = 2**20


def responses_to_records(responses: DataFrame) -> DataFrame:
    """Return one record per valid hit, routed to its topic's channel, and one per reject, to the rejected channel."""
    is_valid = F.col("reason").isNull()
    return validate_listings(responses).select(
        F.when(is_valid, to_channel_name(F.col("topic")))
        .otherwise(REJECTED_CHANNEL)
        .alias("channel"),
        "topic",
        F.col("fetched_at").alias("published_at"),
        F.coalesce("reason", F.lit(MESSAGE_KEY)).alias("msg_key"),
        F.when(is_valid, serialize_post())
        .otherwise(F.col("payload"))
        .alias("msg_value"),
        "response_id",
        "position",
        F.xxhash64("topic", "url", "user_name", whole_seconds(F.col("ts"))).alias(
            "post_hash"
        ),
    )


class _Publisher:
    """Publishes requested responses and holds the rest. Each decision is persisted before it is acted on."""

    def __init__(
        self,
        topics: TopicFolder | KafkaTopics,
        runs: DataFrame | None,
        keywords: str | None,
    ):
        self._topics = topics
        self._runs = runs
        self._keywords = keywords
        # ``release`` is the ID of the publish operation that a held response is assigned to.
        columns = {**RESPONSE_COLUMNS, "release": "bigint"}
        keys = ["response_id", "fetched_at"]
        self.held = KeyedTable(
            topics.spark, f"{topics.path}/held", columns, keys, utc_day("fetched_at")
        )

    def take(self, responses: DataFrame, batch_id: int) -> None:
        version = batch_id * _CHANGES_PER_BATCH
        if self._runs is not None or self._keywords is not None:
            unrequested = self._judged(responses).filter("NOT requested")
            self.held.upsert(
                unrequested.withColumn("release", F.lit(None).cast("bigint")), version
            )
        if self.held.has(version):
            responses = responses.join(
                self.held.changes(version), "response_id", "left_anti"
            )
        self._publish(responses, f"batch-{batch_id}")

    def release(self) -> None:
        """Publish the held responses that are now requested."""
        self._publish_chosen()
        requested = self._judged(self.held.read()).filter("requested")
        if not requested.isEmpty():
            version = self.held.next_batch()
            self.held.upsert(
                requested.withColumn("release", F.lit(version).cast("bigint")), version
            )
            self._publish_chosen()

    def _judged(self, responses: DataFrame) -> DataFrame:
        return flag_requested_responses(responses, self._runs, self._keywords)

    def _publish_chosen(self) -> None:
        pending = self.held.read().filter(F.col("release").isNotNull())
        if first_row := pending.select("release").first():
            self._publish(pending, f"release-{first_row.release}")
            self.held.upsert(pending.limit(0), self.held.next_batch(), removed=pending)

    def _publish(self, responses: DataFrame, batch_name: str) -> None:
        sort_cols = ["topic", "fetched_at", "response_id"]
        self._topics.publish(
            responses_to_records(
                responses.repartitionByRange(*sort_cols).sortWithinPartitions(
                    *sort_cols
                )
            ),
            batch_name,
        )


def publish_responses(
    responses_path: str,
    topics: TopicFolder | KafkaTopics,
    runs: DataFrame | None = None,
    keywords: str | None = None,
) -> None:
    """Publish the saved responses that are requested and not yet published. Write failures propagate to the caller.

    If ``runs`` is given, a response is requested when its topic is a keyword of its own run. The comma-separated
    ``keywords`` overrides the runs' lists. Other responses are held and re-evaluated on every call, so no data is lost
    when a run is recorded late or a keyword is added later. A restart never publishes a response twice.
    """
    publisher = _Publisher(topics, runs, keywords)
    held_table_existed = publisher.held.has(0)
    topics.prepare()
    responses = read_parquet_stream(topics.spark, responses_path, RESPONSE_COLUMNS)
    run_streams(
        {
            f"{topics.path}/checkpoint": responses.writeStream.foreachBatch(
                publisher.take
            )
        }
    )
    if held_table_existed:
        publisher.release()
