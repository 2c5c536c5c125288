"""Sessionization of author activity, for detecting bots and mass posting.

Sessions are stored as *segments*: the part of a session within one day and topic, from its ``first`` to its ``last``
second. A new post only affects segments of its own day, even if its session spans years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.times import epoch_day
from postlake.operators.relational import null_safe_join
from postlake.schemas import DELETED_AUTHOR, POST_KEY
from postlake.sources.batches import KeyedTable
from postlake.streaming.runtime import MergingConsumer

_SEGMENT_KEYS = {
    "user_name": "string",
    "day": "date",
    "topic": "string",
    "first": "bigint",
}
_SEGMENT_COLUMNS = {**_SEGMENT_KEYS, "last": "bigint", "stories": "bigint"}


def _assign_session_ids(segments: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign per-author session IDs, grouping segments that are at most ``gap_seconds`` apart.

    Time is split into buckets one gap wide. Segments that start in the same bucket share a session, so the window
    only sorts each author's buckets, however many posts the author has.
    """
    segments = segments.withColumn("cell", F.floor(F.col("first") / gap_seconds))
    window = Window.partitionBy("user_name").orderBy("cell")
    exceeds_gap = (
        F.col("first")
        - F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
        > gap_seconds
    )
    bucket_sessions = (
        segments.groupBy("user_name", "cell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("after_pause", exceeds_gap)
        .select(
            "user_name", "cell", F.count_if("after_pause").over(window).alias("session")
        )
    )
    return null_safe_join(segments, bucket_sessions, ["user_name", "cell"])


def build_daily_segments(posts: DataFrame, gap_seconds: int) -> DataFrame:
    """Build segments from distinct posts. A story in several topics is counted under the first in sort order."""
    is_first_topic = (
        F.row_number().over(
            Window.partitionBy("user_name", "url", "ts").orderBy("topic")
        )
        == 1
    )
    events = posts.withColumns(
        {"first": F.col("ts"), "last": F.col("ts"), "counts_here": is_first_topic}
    )
    day = epoch_day(F.col("ts")).alias("day")
    segments = _assign_session_ids(events, gap_seconds).groupBy(
        "user_name", day, "topic", "session"
    )
    return segments.agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.count_if("counts_here").alias("stories"),
    ).drop("session")


def build_author_sessions(segments: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge segments into full sessions, with distinct story and topic counts."""
    sessions = _assign_session_ids(segments, gap_seconds).groupBy(
        "user_name", "session"
    )
    return sessions.agg(
        F.timestamp_seconds(F.min("first")).alias("first_at"),
        F.timestamp_seconds(F.max("last")).alias("last_at"),
        F.sum("stories").alias("stories"),
        F.count_distinct("topic").alias("topics"),
    ).drop("session")


class AuthorSessions(MergingConsumer):
    """Maintains each author's sessions, including open ones. A late post may merge two sessions.

    A batch reads only the creation-date partitions of its new posts, and rebuilds only their authors' segments there.
    """

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = 1800):
        super().__init__(spark, root)
        self._gap = gap_seconds
        self._posts = self.post_log("posts", {"day": "date"}, more_keys=["day"])
        self._stretches = KeyedTable(
            spark,
            f"{root}/sessions",
            _SEGMENT_COLUMNS,
            list(_SEGMENT_KEYS),
            F.col("day"),
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        observations = self.dated_sightings(messages, batch_id).filter(
            F.col("user_name") != DELETED_AUTHOR
        )
        self._posts.append_new(
            observations.select(
                *POST_KEY, epoch_day(F.col("ts")).alias("day")
            ).distinct(),
            batch_id,
        )

        new_posts = self._posts.changes(batch_id)
        lookup_keys = ["user_name", "day"]
        posts = new_posts.unionByName(
            self._posts.lookup(new_posts, batch_id, lookup_keys)
        )
        self._stretches.upsert(
            build_daily_segments(posts, self._gap),
            batch_id,
            self._stretches.lookup(new_posts, batch_id, lookup_keys),
        )

    def read(self) -> DataFrame:
        return build_author_sessions(self._stretches.read(), self._gap)
