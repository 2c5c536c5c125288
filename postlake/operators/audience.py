"""Subscriber growth and author retention. Rows are aggregated by day or week before any window function is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.times import creation_day, load_time, utc_day
from postlake.operators.relational import with_required
from postlake.schemas import DELETED_AUTHOR


def subscriber_growth(lake: DataFrame) -> DataFrame:
    """Return each subreddit's daily subscriber count and change, from its first observation to its last.

    Each day uses its latest observation. Missing days are forward-filled and have ``observed`` set to false.
    """
    observations = lake.withColumnRenamed("subreddit_subscriber_count", "members")
    observations = observations.filter(
        F.col("subreddit").isNotNull() & F.col("members").isNotNull()
    )
    subreddit_window = Window.partitionBy("subreddit").orderBy("day")
    observed_days = (
        with_required(observations, "at", load_time())
        .groupBy("subreddit", utc_day("at").alias("day"))
        .agg(F.max(F.struct("at", "members"))["members"].alias("subscribers"))
        .withColumns(
            {
                "change": F.col("subscribers").cast("bigint")
                - F.lag("subscribers").over(subreddit_window),
                "holds_until": F.coalesce(
                    F.date_sub(F.lead("day").over(subreddit_window), 1), "day"
                ),
            }
        )
    )
    filled_days = observed_days.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.datediff("holds_until", "day")))
    )
    is_observed = F.col("days_later") == 0
    return filled_days.select(
        "subreddit",
        F.date_add("day", "days_later").alias("date"),
        is_observed.alias("observed"),
        "subscribers",
        F.when(is_observed, F.col("change")).otherwise(0).alias("daily_change"),
    )


def author_retention(lake: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping authors by the week of their first post. Weeks start on Monday."""
    week_start = F.date_sub(F.next_day(creation_day(), "Monday"), 7)
    cohorts = (
        with_required(
            lake.filter(F.col("user_name") != DELETED_AUTHOR), "week", week_start
        )
        .select("user_name", "week")
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_name")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("authors"))
    )
    cohort_size = F.max("authors").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retention", F.col("authors") / cohort_size)
