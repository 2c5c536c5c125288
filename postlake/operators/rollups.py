"""Counts and averages over the lake. Observations are not deduplicated, so a post observed five times counts five times.

All aggregations use map-side partial aggregation, which mitigates skew from a dominant topic, author or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.identity import hash_columns
from postlake.functions.times import creation_seconds, load_day
from postlake.operators.relational import null_safe_join, with_required
from postlake.schemas import DELETED_AUTHOR, LAKE_COLUMNS


def count_by_load_day(lake: DataFrame, *keys: str) -> DataFrame:
    """Count rows by load day and any additional keys. Unparseable load times are grouped under a null ``date``."""
    return lake.groupBy(load_day().alias("date"), *keys).count()


def count_posts_per_user(lake: DataFrame) -> DataFrame:
    """Count rows per author, sorted by descending count. Null authors are excluded."""
    counts = lake.filter(F.col("user_name").isNotNull()).groupBy("user_name").count()
    # Most authors share a few small counts; adding the name to the sort key avoids skewed range partitions.
    return counts.orderBy(F.desc("count"), "user_name")


def count_posts_per_day(lake: DataFrame) -> DataFrame:
    """Count rows per load day, with the date formatted as ``yyyy-MM-dd``."""
    return count_by_load_day(lake).withColumn("date", F.col("date").cast("string"))


def count_posts_per_user_day(lake: DataFrame) -> DataFrame:
    """Count rows per load day (formatted as ``yyyy-MM-dd``) and author. Null authors form their own group."""
    return count_by_load_day(lake, "user_name").withColumn(
        "date", F.col("date").cast("string")
    )


def count_posts_per_topic(lake: DataFrame) -> DataFrame:
    """Count rows per topic, including the null topic."""
    return lake.groupBy("topic").count()


def compute_avg_score_per_topic(lake: DataFrame) -> DataFrame:
    """Compute the mean score per topic, or null for a topic without scores."""
    return lake.groupBy("topic").agg(F.avg("score").alias("avg_score"))


def top_users(lake: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most active authors in order, ranked from 1. Ties are broken by ascending name."""
    sort_key = F.struct((-F.col("count")).alias("fewer_rows"), "user_name", "count")
    top_users = (
        count_posts_per_user(lake)
        .limit(k)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("places"))
    )
    ranked = top_users.select(F.posexplode("places").alias("index", "place"))
    return ranked.select(
        (F.col("index") + 1).alias("rank"), "place.user_name", "place.count"
    )


def get_top_users_per_day(lake: DataFrame) -> DataFrame:
    """Return each load day's most active authors, including ties, with their share of that day's total rows."""
    counts = count_by_load_day(lake, "user_name")
    counts = counts.withColumn(
        "contending",
        F.when(
            F.col("date").isNotNull() & F.col("user_name").isNotNull(), F.col("count")
        ),
    )
    daily_stats = counts.groupBy("date").agg(
        F.max("contending").alias("contending"), F.sum("count").alias("day_rows")
    )
    top_users = null_safe_join(
        counts,
        daily_stats.filter(F.col("contending").isNotNull()),
        ["date", "contending"],
    )
    return top_users.select(
        "date",
        "user_name",
        "count",
        (F.col("count") / F.col("day_rows")).alias("share"),
    )


def get_largest_subreddit_per_day(lake: DataFrame) -> DataFrame:
    """Return the subreddit with the most subscribers per topic and load day. Ties are broken by ascending name."""
    subscriber_counts = (
        lake.filter(
            F.col("subreddit").isNotNull()
            & F.col("subreddit_subscriber_count").isNotNull()
        )
        .transform(with_required, "date", load_day())
        .groupBy("date", "topic", "subreddit")
        .agg(F.max("subreddit_subscriber_count").alias("subscribers"))
    )
    sort_key = F.struct(
        -F.col("subscribers").cast("bigint"), "subreddit", "subscribers"
    )
    largest = subscriber_counts.groupBy("date", "topic").agg(
        F.min(sort_key).alias("largest")
    )
    return largest.select("date", "topic", "largest.subreddit", "largest.subscribers")


def build_activity_cube(lake: DataFrame) -> DataFrame:
    """Build a cube of row count, distinct authors and mean score over load day, topic and subreddit type.

    The ``by_`` flags mark the dimensions a row is grouped by, distinguishing subtotals from groups with null keys.
    """
    # The cube expands its input eightfold, so pre-aggregate to one row per author and combination of dimensions.
    pre_aggregated = lake.groupBy(
        load_day().alias("date"), "topic", "subreddit_type", "user_name"
    ).agg(
        F.count("*").alias("rows"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored_rows"),
    )
    grouping_flags = {
        "by_date": "date",
        "by_topic": "topic",
        "by_type": "subreddit_type",
    }
    subtotals = pre_aggregated.cube(*grouping_flags.values()).agg(
        *(
            (F.grouping(column) == 0).alias(flag)
            for flag, column in grouping_flags.items()
        ),
        F.sum("rows").alias("count"),
        F.count_distinct("user_name").alias("authors"),
        F.try_divide(F.sum("score_sum"), F.sum("scored_rows")).alias("avg_score"),
    )
    return subtotals.select(
        *grouping_flags, *grouping_flags.values(), "count", "authors", "avg_score"
    )


def build_quality_report(lake: DataFrame) -> DataFrame:
    """Count, per topic, the rows failing each data quality check and the exact duplicates beyond the first copy."""
    failure_conditions = {
        "bad_etl_date": load_day().isNull(),
        "bad_ts": creation_seconds().isNull(),
        "no_author": F.col("user_name").isNull()
        | F.col("user_name").isin("", DELETED_AUTHOR),
        "no_score": F.col("score").isNull(),
        "bad_ratio": ~F.col("vote_ratio").between(0, 1),
    }
    # Detect duplicates using a hash of the text columns to avoid shuffling the text itself.
    text_cols = [
        name
        for name, sql_type in LAKE_COLUMNS.items()
        if sql_type == "string" and name != "topic"
    ]
    other_cols = [name for name in LAKE_COLUMNS if name not in text_cols]
    distinct_rows = (
        lake.withColumns(failure_conditions)
        .groupBy(F.unhex(hash_columns(*text_cols)), *other_cols, *failure_conditions)
        .count()
    )
    row_count = F.col("count")
    return distinct_rows.groupBy("topic").agg(
        F.sum(row_count).alias("total_rows"),
        *(
            F.sum(F.when(F.col(check), row_count).otherwise(0)).alias(check)
            for check in failure_conditions
        ),
        F.sum(row_count - 1).alias("extra_copies"),
    )
