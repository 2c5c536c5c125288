"""Topic metrics: load lag, subreddit distribution, overlap and volume spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    creation_seconds,
    load_time,
)
from postlake.operators.posts import get_posts_with_creation_time
from postlake.operators.relational import null_safe_join, with_required
from postlake.schemas import POST_KEY
from postlake.scratch import materialize

# Lag buckets of 2**16 seconds keep both the distinct values per bucket and the buckets per topic small.
_LAG_BUCKET_BITS = 16
_TOPICS_PER_BLOCK = 128


def compute_load_lag(
    lake: DataFrame, late_threshold_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Compute each topic's exact median, 95th percentile and maximum lag in seconds from post creation to first load.

    To avoid sorting an entire topic, bucket counts locate the lag bucket containing each percentile, and only that
    bucket's values are sorted.
    """
    posts = (
        lake.withColumn("at", load_time())
        .groupBy(*POST_KEY)
        .agg(F.min("at").alias("first_load"))
    )
    posts = with_required(
        posts, "lag", F.unix_seconds("first_load") - creation_seconds()
    )
    lag_counts = materialize(posts.groupBy("topic", "lag").count(), "lags")
    lag_counts = lag_counts.withColumn("band", F.shiftright("lag", _LAG_BUCKET_BITS))

    buckets = lag_counts.groupBy("topic", "band").agg(
        F.sum("count").alias("in_band"),
        F.max("lag").alias("longest"),
        F.sum(
            F.when(F.col("lag") > late_threshold_seconds, F.col("count")).otherwise(0)
        ).alias("late"),
    )
    topic_window = Window.partitionBy("topic")
    buckets = buckets.withColumns(
        {
            "below": F.sum("in_band").over(topic_window.orderBy("band"))
            - F.col("in_band"),
            "posts": F.sum("in_band").over(topic_window),
            "max_seconds": F.max("longest").over(topic_window),
            "late_posts": F.sum("late").over(topic_window),
        }
    )
    ranks = {
        "median_seconds": F.expr("(posts + 1) DIV 2"),
        "p95_seconds": F.expr("(95 * posts + 99) DIV 100"),
    }
    contains_rank = F.exists(
        F.array(*ranks.values()),
        lambda rank: (rank - F.col("below")).between(1, F.col("in_band")),
    )

    cumulative_count = F.col("below") + F.sum("count").over(
        Window.partitionBy("topic", "band").orderBy("lag")
    )
    return (
        null_safe_join(lag_counts, buckets.filter(contains_rank), ["topic", "band"])
        .withColumn("reached", cumulative_count)
        .groupBy("topic", "posts", "max_seconds", "late_posts")
        .agg(
            *(
                F.min(F.when(F.col("reached") >= rank, F.col("lag"))).alias(name)
                for name, rank in ranks.items()
            )
        )
        .select("topic", "posts", *ranks, "max_seconds", "late_posts")
    )


def compute_subreddit_distribution(lake: DataFrame) -> DataFrame:
    """Compute each subreddit's post count and share per topic, flagging subreddits whose name matches the topic."""
    valid_rows = lake.filter(
        F.col("topic").isNotNull() & F.col("subreddit").isNotNull()
    )
    counts = (
        valid_rows.select("subreddit", *POST_KEY)
        .distinct()
        .groupBy("topic", "subreddit")
        .count()
    )
    totals = counts.groupBy("topic").agg(F.sum("count").alias("total"))
    return null_safe_join(counts, totals, ["topic"]).select(
        "topic",
        "subreddit",
        F.col("count").alias("posts"),
        (F.col("count") / F.col("total")).alias("share"),
        (F.lower("subreddit") == F.lower("topic")).alias("namesake"),
    )


def compute_topic_overlap(lake: DataFrame) -> DataFrame:
    """Compute the shared story count and Jaccard similarity for each pair of topics with stories in common.

    A story is a post regardless of its topic. To avoid a self-join, stories are counted per distinct topic set, and
    each set contributes its count to every pair it contains. Large sets are split into blocks across tasks.
    """
    stories = lake.filter(F.col("topic").isNotNull() & F.col("url").isNotNull())
    story_key = ["url", "user_name", "ts"]
    topic_sets = (
        stories.groupBy(F.xxhash64(*story_key), *story_key)
        .agg(F.sort_array(F.collect_set("topic")).alias("topics"))
        .groupBy("topics")
        .agg(F.count("*").alias("stories"))
    )
    topic_sets = materialize(topic_sets, "topic-sets")
    story_counts = (
        topic_sets.select(F.explode("topics").alias("topic"), "stories")
        .groupBy("topic")
        .sum("stories")
    )

    num_topics = F.size("topics")
    step = F.lit(_TOPICS_PER_BLOCK)
    blocks = (
        topic_sets.filter(num_topics > 1)
        .withColumn("first", F.explode(F.sequence(F.lit(1), num_topics, step)))
        .withColumn("second", F.explode(F.sequence("first", num_topics, step)))
        .select(
            F.slice("topics", "first", step).alias("a"),
            F.slice("topics", "second", step).alias("b"),
            "stories",
        )
        .repartition("a", "b")
    )
    pairs = (
        blocks.withColumn("topic_a", F.explode("a"))
        .withColumn("topic_b", F.explode("b"))
        .filter(F.col("topic_a") < F.col("topic_b"))
        .groupBy("topic_a", "topic_b")
        .agg(F.sum("stories").alias("shared"))
    )
    pairs = null_safe_join(pairs, story_counts.toDF("topic_a", "in_a"), ["topic_a"])
    pairs = null_safe_join(pairs, story_counts.toDF("topic_b", "in_b"), ["topic_b"])
    union_size = F.col("in_a") + F.col("in_b") - F.col("shared")
    return pairs.select(
        "topic_a", "topic_b", "shared", (F.col("shared") / union_size).alias("jaccard")
    )


def detect_volume_spikes(
    lake: DataFrame, baseline_hours: int = 168, z_threshold: int = 3, min_posts: int = 5
) -> DataFrame:
    """Find hours when a topic's new post count is over ``z_threshold`` standard deviations above its trailing mean.

    Hours without posts count as zero. They don't affect the sum or sum of squares, so no rows are generated for them.
    """
    hourly = (
        get_posts_with_creation_time(lake)
        .groupBy("topic", F.floor(F.col("created") / HOUR_SECONDS).alias("hour"))
        .count()
    )
    # Use exact integer arithmetic so floating-point error never flags a count exactly on the threshold.
    posts = F.col("count").cast("decimal(15, 0)")
    baseline_window = (
        Window.partitionBy("topic").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    hourly = hourly.withColumns(
        {
            "total": F.coalesce(F.sum("count").over(baseline_window), F.lit(0)).cast(
                "decimal(18, 0)"
            ),
            "squares": F.coalesce(F.sum(posts * posts).over(baseline_window), F.lit(0)),
        }
    )
    scaled_diff = posts * baseline_hours - F.col("total")
    scaled_variance = F.col("squares") * baseline_hours - F.col("total") * F.col(
        "total"
    )
    return hourly.filter(
        (posts >= min_posts)
        & (scaled_diff > 0)
        & (scaled_diff * scaled_diff > scaled_variance * z_threshold**2)
    ).select(
        "topic",
        F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("hour_start"),
        F.col("count").alias("posts"),
        (F.col("total").cast("double") / baseline_hours).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_hours).alias("baseline_stddev"),
    )
