"""Forecast daily post volume per topic one week ahead."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.times import epoch_day
from postlake.operators.posts import get_posts_with_creation_time
from postlake.scratch import materialize


def daily_volume(lake: DataFrame) -> DataFrame:
    """Count the ``posts`` created per topic and day."""
    by_topic_day = get_posts_with_creation_time(lake).groupBy(
        "topic", epoch_day(F.col("created")).alias("date")
    )
    return by_topic_day.agg(F.count("*").alias("posts"))


def _compute_weekday_shares(history: DataFrame) -> list[float]:
    """Return each weekday's share of posts. Add-one smoothing keeps the shares defined when history is sparse."""
    totals = dict(history.groupBy("weekday").sum("posts").collect())
    smoothed = [totals.get(weekday, 0) + 1 for weekday in range(7)]
    return [count / sum(smoothed) for count in smoothed]


def _median(sorted_values: Column) -> Column:
    middle = (F.size(sorted_values) - 1) / 2
    return (
        F.get(sorted_values, F.floor(middle).cast("int"))
        + F.get(sorted_values, F.ceil(middle).cast("int"))
    ) / 2


def _compute_weekly_medians(history: DataFrame, lookback_weeks: int) -> DataFrame:
    """Return each topic's median weekly post count. Empty weeks count as zero unless they precede its first post."""
    totals = (
        F.sum(F.when(F.col("weeks_back") == lag, F.col("posts")).otherwise(0))
        for lag in range(1, lookback_weeks + 1)
    )
    totals_since_start = F.slice(
        F.array(*totals), 1, F.least(F.max("weeks_back"), F.lit(lookback_weeks))
    )
    weekly_totals = history.groupBy("topic").agg(
        F.sort_array(totals_since_start).alias("weekly")
    )
    return weekly_totals.select("topic", _median(F.col("weekly")).alias("level"))


def forecast_week(
    volume: DataFrame, start_date: date, lookback_weeks: int = 5
) -> DataFrame:
    """Return a seven-day ``forecast`` from ``start_date`` for each topic with earlier posts, using only those posts.

    A topic's level is its median weekly volume over ``lookback_weeks``, which is robust to one-off spikes. It is split
    across days using the weekly seasonality of all topics combined, as most have too few posts to estimate their own.
    """
    days_back = F.datediff(F.lit(start_date), "date")
    history = volume.filter(days_back > 0).withColumns(
        {
            "weeks_back": F.ceil(days_back / 7).cast("int"),
            "weekday": F.pmod(-days_back, F.lit(7)),
        }
    )
    shares = _compute_weekday_shares(
        history.filter(F.col("weeks_back") <= lookback_weeks)
    )
    topic_days = _compute_weekly_medians(history, lookback_weeks).select(
        "*", F.posexplode(F.lit(shares)).alias("weekday", "share")
    )
    forecast = F.col("level") * F.col("share")
    return topic_days.select(
        "topic",
        F.date_add(F.lit(start_date), "weekday").alias("date"),
        forecast.alias("forecast"),
    )


def backtest_last_week(lake: DataFrame) -> DataFrame:
    """Forecast the week ending on the latest creation date, with actual ``posts`` and a ``week_before`` baseline."""
    volume = materialize(daily_volume(lake), "daily-volume")
    end_date = volume.agg(F.max("date")).first()[0] or date.today()
    week_before = volume.select(
        "topic",
        F.date_add("date", 7).alias("date"),
        F.col("posts").alias("week_before"),
    )
    return (
        forecast_week(volume, end_date - timedelta(days=6))
        .join(volume, ["topic", "date"], "left")
        .join(week_before, ["topic", "date"], "left")
        .select("topic", "date", "posts", "week_before", "forecast")
        .fillna(0, ["posts", "week_before"])
    )
