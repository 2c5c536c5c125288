"""Consumers that load topic messages into the lake and into search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postlake.functions.identity import post_id
from postlake.operators.messages import (
    messages_to_lake_rows,
    messages_to_observations,
    get_malformed_messages,
    with_parsed_post,
)
from postlake.operators.posts import group_by_post
from postlake.schemas import POST_KEY
from postlake.sources.batches import BatchStore
from postlake.sources.bulk import DEFAULT_INDEX, to_bulk_lines
from postlake.sources.lake import Lake
from postlake.streaming.runtime import Consumer, MergingConsumer

_DOCUMENT_FIELDS = {
    "title": "string",
    "text": "string",
    "subreddit": "string",
    "score": "double",
    "nsfw": "boolean",
}


class LakeLoader(Consumer):
    """Writes every parseable message to the lake exactly once, without deduplicating resent values or repeated posts.

    Messages whose value is not a JSON object are stored as rejects.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.lake = Lake(spark, f"{root}/posts")

    def sinks(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        self.lake.prepare()
        return {"posts": messages.writeStream.foreachBatch(self.apply)}

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Write one micro-batch idempotently, parsing it once for both the lake and the rejects."""
        parsed = with_parsed_post(messages).withColumn(
            "msg_value", F.when(F.col("post").isNull(), F.col("msg_value"))
        )
        try:
            self.reject(get_malformed_messages(parsed.persist()), batch_id)
            self.lake.add(messages_to_lake_rows(parsed), f"batch-{batch_id}")
        finally:
            parsed.unpersist()

    def read(self) -> DataFrame:
        return self.lake.read().drop("load_day")


def _filter_newer_messages(new: DataFrame, existing: DataFrame) -> DataFrame:
    joined = new.join(
        existing.select("doc_id", F.col("msg_offset").alias("stored_offset")),
        "doc_id",
        "left",
    )
    return joined.filter(
        F.col("stored_offset").isNull() | (F.col("msg_offset") > F.col("stored_offset"))
    )


class SearchLoader(MergingConsumer):
    """Maintains one search document per post, taking all fields from the post's message with the highest offset.

    Each batch also writes its changed documents as bulk files for a search engine to load. Rejected messages are
    stored by default. Disable ``keep_rejects`` if a lake loader on the same topics already stores them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        index: str = DEFAULT_INDEX,
        keep_rejects: bool = True,
    ):
        super().__init__(spark, root)
        self._index = index
        self._keep_rejects = keep_rejects
        self._documents = self.post_table(
            "documents",
            {"doc_id": "string", "msg_offset": "bigint", **_DOCUMENT_FIELDS},
        )
        self.bulk_files = BatchStore(spark, f"{root}/bulk", {"value": "string"}, "text")

    def sinks(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        sinks = super().sinks(messages)
        if self._keep_rejects:
            sinks["rejects"] = get_malformed_messages(
                messages
            ).writeStream.foreachBatch(self.reject)
        return sinks

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        latest_message = F.max(F.struct("msg_offset", *_DOCUMENT_FIELDS)).alias(
            "winner"
        )
        latest_per_post = group_by_post(
            messages_to_observations(messages, *_DOCUMENT_FIELDS)
        ).agg(latest_message)
        documents = latest_per_post.select(
            *POST_KEY, post_id().alias("doc_id"), "winner.*"
        )
        self._documents.merge(documents, batch_id, _filter_newer_messages)
        updates = self._documents.changes(batch_id)
        self.bulk_files.write(
            to_bulk_lines(
                updates, [*POST_KEY, *_DOCUMENT_FIELDS], self._index, "msg_offset"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._documents.read()
