"""Aggregate observations into posts: latest state, score and revision history, and rankings per topic.

The lake can be heavily skewed towards a single post. A post's observations are therefore reduced with map-side
partial aggregation and never sorted together in a single window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from postlake.functions.identity import hash_columns
from postlake.functions.text import concat_title_and_text
from postlake.functions.times import (
    creation_day,
    creation_seconds,
    load_time,
    hourly_rate,
    utc_day,
)
from postlake.operators.relational import top_k_per_group, with_required
from postlake.schemas import PAGE_SIZE, POST_KEY

# Grouping keys of :func:`group_by_post`. Regrouping its result by them requires no additional shuffle.
POST_GROUP_KEYS = ("post_hash", *POST_KEY)


def group_by_post(observations: DataFrame, *extra_keys: Column | str) -> GroupedData:
    """Group observations by the post key and any ``extra_keys``.

    A hash of the post key comes first. Aggregating strings uses sort-based aggregation, and the hash resolves nearly
    every comparison that would otherwise scan identical topics and similar URLs.
    """
    return observations.groupBy(
        F.xxhash64(*POST_KEY).alias("post_hash"), *POST_KEY, *extra_keys
    )


def build_post_ordering(*sort_cols: Column) -> list[Column]:
    """Return ``sort_cols`` followed by the post key, nulls last, as a deterministic tiebreaker."""
    return [*sort_cols, *(F.asc_nulls_last(name) for name in POST_KEY)]


def get_latest_observations(lake: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each post's observation count and its latest load time, score, title, text and ``extra_cols``.

    An unparseable load time sorts as the oldest. Ties are broken by the greatest value of each column, in that order.
    """
    observation = F.struct(
        load_time().alias("loaded_at"), "score", "title", "text", *extra_cols
    )
    posts = group_by_post(lake.withColumn("sighting", observation)).agg(
        F.count("*").alias("sightings"), F.max("sighting").alias("latest")
    )
    return posts.select(*POST_GROUP_KEYS, "sightings", "latest.*")


def get_latest_posts(lake: DataFrame) -> DataFrame:
    """Deduplicate the observations produced by hourly polling, keeping the latest for each post."""
    return get_latest_observations(lake, "vote_ratio", "subreddit").drop("post_hash")


def get_longest_post_texts(lake: DataFrame) -> DataFrame:
    """Return each post's longest combined title and text as ``wording``. The latest may be just a removal notice."""
    candidate = F.struct(
        F.octet_length(concat_title_and_text()),
        concat_title_and_text().alias("wording"),
    )
    return group_by_post(lake.withColumn("candidate", candidate)).agg(
        F.max("candidate")["wording"].alias("wording")
    )


def get_posts_with_creation_time(lake: DataFrame) -> DataFrame:
    """Return the distinct posts that have a topic and a creation time, with ``created`` in epoch seconds."""
    posts = lake.filter(F.col("topic").isNotNull()).select(*POST_KEY).distinct()
    return with_required(posts, "created", creation_seconds())


def get_newest_posts_per_topic(lake: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return the ``k`` most recently created posts per topic, reconstructing the page that a poll would return."""
    newest_posts = top_k_per_group(
        get_posts_with_creation_time(lake),
        ["topic"],
        build_post_ordering(F.desc("created")),
        k,
    )
    return newest_posts.select(
        "topic",
        "rank",
        "url",
        "user_name",
        "ts",
        F.timestamp_seconds("created").alias("created_at"),
    )


def get_top_posts_per_topic_day(lake: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` posts by peak score for each topic and creation day."""
    scored = lake.filter(F.col("topic").isNotNull() & F.col("score").isNotNull())
    posts = with_required(
        scored.groupBy(*POST_KEY).agg(F.max("score").alias("peak_score")),
        "date",
        creation_day(),
    )
    top_posts = top_k_per_group(
        posts, ["topic", "date"], build_post_ordering(F.desc("peak_score")), k
    )
    return top_posts.select(
        "topic", "date", "rank", "url", "user_name", "ts", "peak_score"
    )


def compute_distinct_post_statistics(lake: DataFrame) -> DataFrame:
    """Measure, per topic, how much repeated observations of posts inflate the row count and bias the mean score."""
    posts = lake.groupBy(*POST_KEY).agg(
        F.count("*").alias("rows"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored_rows"),
        F.max("score").alias("peak_score"),
    )
    return posts.groupBy("topic").agg(
        F.sum("rows").alias("sightings"),
        F.count("*").alias("posts"),
        F.avg("rows").alias("repeat_factor"),
        F.try_divide(F.sum("score_sum"), F.sum("scored_rows")).alias("avg_score"),
        F.avg("peak_score").alias("avg_peak_score"),
    )


def compute_score_trajectories(lake: DataFrame) -> DataFrame:
    """Return each post's first, last and peak score readings, and its hourly score gain from first to last.

    A reading is the maximum score observed at one load time. ``peak_at`` is the earliest time the peak was reached.
    """
    scored = with_required(lake.filter(F.col("score").isNotNull()), "at", load_time())
    readings = scored.groupBy(*POST_KEY, "at").agg(F.max("score").alias("score"))
    posts = group_by_post(readings).agg(
        F.count("*").alias("readings"),
        F.min("at").alias("first_at"),
        F.min_by("score", "at").alias("first_score"),
        F.max("at").alias("last_at"),
        F.max_by("score", "at").alias("last_score"),
        F.min_by("at", F.struct(-F.col("score"), "at")).alias("peak_at"),
        F.max("score").alias("peak_score"),
    )
    gain = F.col("last_score").cast("double") - F.col("first_score")
    return posts.withColumn(
        "gain_per_hour", hourly_rate(gain, "first_at", "last_at")
    ).drop("post_hash")


def _detect_daily_text_changes(lake: DataFrame) -> DataFrame:
    """Return the first version of the title and text, and each subsequent change, per post and load day."""
    rows_with_text = lake.filter(F.col("title").isNotNull() & F.col("text").isNotNull())
    versions = (
        group_by_post(
            with_required(rows_with_text, "valid_from", load_time()), "valid_from"
        )
        .agg(F.max(F.struct("title", "text")).alias("wording"))
        .select("post_hash", F.struct(*POST_KEY).alias("post"), "valid_from", "wording")
        .transform(with_required, "day", utc_day("valid_from"))
    )
    day_window = Window.partitionBy("post_hash", "post", "day").orderBy("valid_from")
    changes = versions.withColumn(
        "same", F.col("wording").eqNullSafe(F.lag("wording").over(day_window))
    ).filter("NOT same")
    return changes.withColumns(
        {
            "nth": F.row_number().over(day_window),
            "next_in_day": F.lead("valid_from").over(day_window),
        }
    )


def build_post_revisions(lake: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each post's title and text: one row per revision, with its observed validity.

    Changes are detected within each day. A compact daily summary then supplies the cross-day context: the number of
    prior revisions, whether the day's first version is unchanged from the previous day, and when the first revision
    after that day starts.
    """
    post_day_keys = ["post_hash", "post", "day"]
    changes = _detect_daily_text_changes(lake)
    daily_summaries = (
        changes.withColumn("fingerprint", hash_columns("wording.title", "wording.text"))
        .groupBy(*post_day_keys)
        .agg(
            F.count("*").alias("changes"),
            F.min_by("fingerprint", "nth").alias("opening"),
            F.max_by("fingerprint", "nth").alias("closing"),
            F.min("valid_from").alias("first_change"),
            F.min(F.when(F.col("nth") > 1, F.col("valid_from"))).alias("second_change"),
        )
    )
    post_window = Window.partitionBy("post_hash", "post")
    preceding_days = post_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_days = post_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = (
        F.col("opening")
        .eqNullSafe(F.lag("closing").over(post_window.orderBy("day")))
        .cast("int")
    )
    first_revision_at = F.when(
        F.col("continued") == 1, F.col("second_change")
    ).otherwise(F.col("first_change"))
    day_context = daily_summaries.withColumn("continued", is_continuation).select(
        *post_day_keys,
        "continued",
        F.coalesce(
            F.sum(F.col("changes") - F.col("continued")).over(preceding_days), F.lit(0)
        ).alias("revisions_before"),
        F.min(first_revision_at).over(following_days).alias("next_after_day"),
    )
    revisions = changes.join(day_context, post_day_keys).filter(
        F.col("nth") > F.col("continued")
    )
    return revisions.select(
        "post.*",
        (F.col("revisions_before") + F.col("nth") - F.col("continued"))
        .cast("int")
        .alias("revision"),
        "wording.*",
        "valid_from",
        F.coalesce("next_in_day", "next_after_day").alias("valid_to"),
    )
