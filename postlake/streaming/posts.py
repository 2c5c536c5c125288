"""Consumers that track individual posts: deduplication, search alerts, current scores and rising posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.times import creation_day, load_time, hourly_rate
from postlake.operators.messages import messages_to_observations
from postlake.operators.posts import POST_GROUP_KEYS, group_by_post
from postlake.operators.relational import top_k_per_group
from postlake.operators.search import match_documents
from postlake.schemas import POST_KEY
from postlake.sources.batches import KeyedTable
from postlake.streaming.runtime import MergingConsumer

_READING_COLUMNS = {
    "seen_at": "timestamp",
    "score": "double",
    "previous_at": "timestamp",
    "previous_score": "double",
}
_CURRENT_COLUMNS = {
    **dict.fromkeys(POST_KEY, "string"),
    "seen_at": "timestamp",
    "score": "float",
    "sightings": "bigint",
    "origin": "string",
}


class RepeatRemoval(MergingConsumer):
    """Deduplicates posts with no time limit, keeping the earliest message from the first batch containing each post."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        columns = {"msg_offset": "bigint", "title": "string", "score": "double"}
        self._passed = self.post_log("passed", columns)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        first_message = F.min(F.struct("msg_offset", "title", "score")).alias("first")
        posts = group_by_post(messages_to_observations(messages, "title", "score")).agg(
            first_message
        )
        self._passed.append_new(posts.select(*POST_KEY, "first.*"), batch_id)

    def read(self) -> DataFrame:
        return self._passed.read()


class SearchAlerts(MergingConsumer):
    """Emits one alert per saved search and post, on the first matching message. Later edits never retract an alert."""

    def __init__(self, spark: SparkSession, root: str, searches: DataFrame):
        super().__init__(spark, root)
        self._searches = searches
        self._alerts = self.post_log(
            "alerts", {"search_id": "bigint"}, more_keys=["search_id"]
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        observations = messages_to_observations(messages, "title", "text")
        matches = match_documents(
            observations, self._searches, [*POST_KEY, "msg_offset"]
        )
        self._alerts.append_new(
            matches.select(*POST_KEY, "search_id").distinct(), batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.read().select("search_id", *POST_KEY)


def _aggregate_post_state(observations: DataFrame) -> DataFrame:
    """Aggregate observations or partial states into one state row per post, regardless of input order."""
    origin = F.when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise(
        "both"
    )
    posts = group_by_post(observations).agg(
        F.max(F.struct("seen_at", "score")).alias("latest"),
        F.sum("sightings").alias("sightings"),
        origin.alias("origin"),
    )
    return posts.select(*POST_KEY, "latest.*", "sightings", "origin")


class CurrentPosts(MergingConsumer):
    """Maintains each post's latest timestamp and score, observation count and origin (lake, messages or both).

    Late messages are counted but never overwrite a newer score. Call :meth:`load_lake` before processing any messages.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._posts = KeyedTable(
            spark, f"{root}/posts", _CURRENT_COLUMNS, POST_KEY, creation_day()
        )

    def load_lake(self, lake: DataFrame) -> None:
        """Bootstrap the table with the lake's posts as its first batch, unless it is already loaded."""
        observations = lake.withColumns(
            {"seen_at": load_time(), "sightings": F.lit(1), "origin": F.lit("lake")}
        )
        self._posts.load(_aggregate_post_state(observations))

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        if not self._posts.has(batch_id):
            raise ValueError(
                f"batch {batch_id} needs the lake and all earlier batches to be loaded first"
            )
        observations = messages_to_observations(messages, "score").withColumns(
            {
                "ts": F.col("ts").cast("string"),
                "seen_at": F.col("published_at"),
                "score": F.col("score").cast("float"),
                "sightings": F.lit(1),
                "origin": F.lit("messages"),
            }
        )
        self._posts.merge(
            _aggregate_post_state(observations),
            batch_id + 1,
            lambda new, existing: _aggregate_post_state(new.unionByName(existing)),
        )

    def read(self) -> DataFrame:
        return self._posts.read()


def _readings(observations: DataFrame) -> DataFrame:
    return group_by_post(observations, "seen_at").agg(F.max("score").alias("score"))


def _get_latest_two_readings(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each post's two latest readings. Older ones cannot affect the result, whatever arrives later."""
    previous = F.struct(
        F.col("previous_at").alias("seen_at"), F.col("previous_score").alias("score")
    )
    history = existing.select(
        *POST_KEY, F.inline(F.array(F.struct("seen_at", "score"), previous))
    ).dropna(subset="seen_at")
    latest = top_k_per_group(
        _readings(new.drop("post_hash").unionByName(history)),
        POST_GROUP_KEYS,
        [F.desc("seen_at")],
        2,
    )
    pivot_fields = [(1, "seen_at"), (1, "score"), (2, "seen_at"), (2, "score")]
    agg_exprs = (
        F.max(F.when(F.col("rank") == rank, F.col(column)))
        for rank, column in pivot_fields
    )
    return latest.groupBy(*POST_GROUP_KEYS).agg(
        *(expr.alias(name) for expr, name in zip(agg_exprs, _READING_COLUMNS))
    )


class RisingPosts(MergingConsumer):
    """Maintains the posts that gained at least ``min_gain`` points per hour between their two latest readings.

    A reading is a post's highest score at a given publication time. Posts that fall below the threshold are removed.
    """

    def __init__(self, spark: SparkSession, root: str, min_gain: float = 5.0):
        super().__init__(spark, root)
        self._min_gain = min_gain
        self._readings = self.post_table("readings", _READING_COLUMNS)
        self._rising = self.post_table(
            "rising", {**_READING_COLUMNS, "gain_per_hour": "double"}
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        scored = messages_to_observations(messages, "score").filter(
            F.col("score").isNotNull()
        )
        self._readings.merge(
            _readings(scored.withColumnRenamed("published_at", "seen_at")),
            batch_id,
            _get_latest_two_readings,
        )

        gain = hourly_rate(
            F.col("score") - F.col("previous_score"), "previous_at", "seen_at"
        )
        updates = self._readings.changes(batch_id).withColumn("gain_per_hour", gain)
        rising = updates.filter(F.col("gain_per_hour") >= self._min_gain)
        self._rising.upsert(
            rising, batch_id, removed=self._rising.lookup(updates, batch_id)
        )

    def read(self) -> DataFrame:
        return self._rising.read()
