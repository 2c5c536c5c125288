"""Consumers that update aggregates as messages arrive, instead of waiting for the nightly job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postlake.functions.times import HOUR_SECONDS, utc_day
from postlake.jobs.refresh import StatisticsTables
from postlake.operators.messages import decode_messages
from postlake.operators.relational import null_safe_join, create_local_df
from postlake.operators.totals import (
    TOTAL_COLUMNS,
    TOTAL_KEYS,
    compute_lake_totals,
    compute_message_totals,
)
from postlake.schemas import POST_KEY
from postlake.scratch import materialized
from postlake.sources.batches import KeyedTable
from postlake.sources.warehouse import Warehouse
from postlake.streaming.runtime import Consumer, MergingConsumer

_DAILY_STATISTICS_COLUMNS = {
    "topic": "string",
    "date": "date",
    "count": "bigint",
    "avg_score": "double",
}
_WINDOW_KEYS = {
    "topic": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
}
_WINDOW_COUNT_COLUMNS = {"posts": "bigint", "nsfw_posts": "bigint"}


class DailyStatistics(Consumer):
    """Maintains the message count and mean score per topic and publication date.

    The state is one small row per topic and day, so no watermark is used and late messages still update their day.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._days = KeyedTable(
            spark,
            f"{root}/days",
            _DAILY_STATISTICS_COLUMNS,
            ["topic", "date"],
            F.col("date"),
        )

    def sinks(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        grouped = decode_messages(messages, ["score"]).groupBy(
            "topic", utc_day("published_at").alias("date")
        )
        statistics = grouped.agg(
            F.count("*").alias("count"), F.avg("score").alias("avg_score")
        )
        return {
            "days": statistics.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if self._days.has(batch_id):
            # The state store only advances when a batch is evaluated, so run it even if it was written before a restart.
            updates.write.format("noop").mode("append").save()
        else:
            self._days.upsert(updates.hint("rebalance", "topic", "date"), batch_id)

    def read(self) -> DataFrame:
        return self._days.read()


def _filter_new_or_newly_nsfw_posts(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the posts that are new or flagged NSFW for the first time."""
    joined = null_safe_join(
        new,
        existing.select(*POST_KEY, F.col("nsfw").alias("was_nsfw")),
        POST_KEY,
        "left",
    )
    return joined.withColumn("is_new", F.col("was_nsfw").isNull()).filter(
        "is_new OR (nsfw AND NOT was_nsfw)"
    )


class SlidingActivity(MergingConsumer):
    """Counts total and NSFW posts per topic in sliding windows of creation time that start every hour, on the hour.

    Each post is counted once, however often it is published, and is NSFW if any of its messages is flagged.
    """

    def __init__(self, spark: SparkSession, root: str, hours: int = 6):
        super().__init__(spark, root)
        self._hours = hours
        self._posts = self.post_table("posts", {"nsfw": "boolean", "is_new": "boolean"})
        columns = {**_WINDOW_KEYS, **_WINDOW_COUNT_COLUMNS}
        self._windows = KeyedTable(
            spark,
            f"{root}/windows",
            columns,
            list(_WINDOW_KEYS),
            utc_day("window_start"),
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        observations = self.dated_sightings(messages, batch_id, "nsfw")
        posts = observations.groupBy(*POST_KEY).agg(
            (F.count_if("nsfw") > 0).alias("nsfw")
        )
        self._posts.merge(posts, batch_id, _filter_new_or_newly_nsfw_posts)

        hour = F.timestamp_seconds(
            F.floor(F.col("ts") / HOUR_SECONDS) * HOUR_SECONDS
        ).alias("hour")
        increments = (
            self._posts.changes(batch_id)
            .groupBy("topic", hour)
            .agg(
                F.count_if("is_new").alias("posts"),
                F.count_if("nsfw").alias("nsfw_posts"),
            )
            .withColumn("window", F.window("hour", f"{self._hours} hours", "1 hour"))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )
        self._windows.add(
            increments.select(*_WINDOW_KEYS, *_WINDOW_COUNT_COLUMNS), batch_id
        )

    def read(self) -> DataFrame:
        return self._windows.read()


def _exclude_author_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("grain") != "user_name")


class IncrementalStatistics(MergingConsumer):
    """Merges new messages into the five statistics tables, matching a full recompute without reading the lake.

    Running totals are stored under the root. Each batch updates the totals for its keys, then rewrites the affected
    days and the small topic tables. The author table is a view over daily totals, so a batch never reads or writes
    author rows for other days. Use a dedicated namespace and call :meth:`load_lake` before processing any messages.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse):
        super().__init__(spark, root)
        self._tables = StatisticsTables(warehouse, authors_as_view=True)
        self._totals = KeyedTable(
            spark, f"{root}/totals", TOTAL_COLUMNS, TOTAL_KEYS, F.col("date")
        )

    def load_lake(self, lake: DataFrame) -> None:
        """Bootstrap the totals and the five tables from the lake, unless they are already loaded."""
        if not self._totals.has(1):
            self._totals.load(_exclude_author_totals(compute_lake_totals(lake)))
            self._tables.replace(self._totals.read())

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        if not self._totals.has(batch_id):
            raise ValueError(
                f"batch {batch_id} needs the lake and all earlier batches to be loaded first"
            )
        self._totals.add(
            _exclude_author_totals(compute_message_totals(messages)), batch_id + 1
        )
        # Topic totals have no date, and are always included because their tables are fully overwritten.
        all_topics = create_local_df(
            self.spark, {"grain": "string", "date": "date"}, [{"grain": "topic"}]
        )
        affected_keys = (
            self._totals.changes(batch_id + 1)
            .select(*all_topics.columns)
            .union(all_topics)
        )
        with materialized(
            self._totals.lookup(affected_keys, keys=affected_keys.columns), "totals"
        ) as totals:
            self._tables.replace(totals, keep_other_days=True)

    def read(self) -> DataFrame:
        return self._tables.read()
