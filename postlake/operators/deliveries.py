"""Delivery audits for messages and files: duplicates, out-of-order arrivals and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.times import HOUR_SECONDS, creation_seconds, load_time, utc_day
from postlake.operators.relational import null_safe_join, with_required
from postlake.schemas import POST_KEY
from postlake.scratch import materialize


def _with_delays(messages: DataFrame) -> DataFrame:
    """Compute each message's ``delay``: how many seconds it lags its topic's latest publish time up to that offset.

    Messages are range-partitioned by topic and offset. The running maximum is computed within, then across, partitions.
    """
    partitioned = messages.select(
        "topic", "msg_offset", "published_at"
    ).repartitionByRange("topic", "msg_offset")
    with_partition_ids = materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "offset-slices"
    )
    preceding_window = (
        Window.partitionBy("topic")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_maxima = with_partition_ids.groupBy("topic", "slice").agg(
        F.max("published_at").alias("newest")
    )
    preceding_maxima = partition_maxima.select(
        "topic", "slice", F.max("newest").over(preceding_window).alias("newest_before")
    )
    running_max = F.max("published_at").over(
        Window.partitionBy("topic", "slice").orderBy("msg_offset")
    )
    delay_micros = F.unix_micros(
        F.greatest("newest_before", running_max)
    ) - F.unix_micros("published_at")
    return with_partition_ids.join(preceding_maxima, ["topic", "slice"]).withColumn(
        "delay", delay_micros / 1e6
    )


def audit_deliveries(
    messages: DataFrame, polling_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Return the total, resent, out-of-order and overdue message counts and the maximum delay per topic and day.

    A message is resent if it duplicates the topic, publish time and value of an earlier one, parseable or not. It is
    overdue if its delay exceeds ``polling_seconds``.
    """
    day = utc_day("published_at").alias("date")
    distinct_count = F.count_distinct(
        F.struct("published_at", F.unhex(F.sha2("msg_value", 256)))
    )
    resent_count = (F.count("*") - distinct_count).alias("resent")
    duplicate_stats = messages.groupBy("topic", day).agg(
        F.count("*").alias("messages"), resent_count
    )
    delay_stats = (
        _with_delays(messages)
        .groupBy("topic", day)
        .agg(
            F.count_if(F.col("delay") > 0).alias("out_of_order"),
            F.count_if(F.col("delay") > polling_seconds).alias("overdue"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return duplicate_stats.join(delay_stats, ["topic", "date"])


def _find_outage_hours(loads: DataFrame) -> DataFrame:
    """Return each outage's first ``hour`` and those in which a post was due, with the outage's ``start`` and ``end``.

    The unpartitioned windows process at most one row per clock hour, regardless of lake size.
    """
    hour_markers = F.array(
        F.struct(F.col("hour"), F.lit(True).alias("loaded")),
        F.struct((F.col("hour") + 1).alias("hour"), F.lit(False).alias("loaded")),
        F.struct(F.col("due").alias("hour"), F.lit(False).alias("loaded")),
    )
    hours = (
        loads.select(F.inline(hour_markers))
        .groupBy("hour")
        .agg(F.bool_or("loaded").alias("loaded"))
    )
    loaded_hour = F.when(F.col("loaded"), F.col("hour"))
    outage_bounds = {
        "start": F.max(loaded_hour).over(Window.orderBy("hour")) + 1,
        "end": F.min(loaded_hour).over(Window.orderBy(F.desc("hour"))),
    }
    return hours.withColumns(outage_bounds).filter("NOT loaded").dropna().drop("loaded")


def find_load_outages(lake: DataFrame) -> DataFrame:
    """Find runs of clock hours with no loads, returning one row per outage and file that delivered posts due during it.

    A post is due in the hour after its creation, and is attributed to the files containing it at its earliest load
    time. An outage that delayed no posts has one row with a null filename. Date-only load times are ignored.
    """
    timestamped_rows = with_required(
        lake.filter(F.col("etl_date").contains(":")), "loaded_at", load_time()
    )
    hour_columns = {
        "hour": F.floor(F.unix_seconds("loaded_at") / HOUR_SECONDS),
        "due": F.floor(creation_seconds() / HOUR_SECONDS) + 1,
    }
    loads = timestamped_rows.withColumns(hour_columns)
    outage_hours = materialize(
        _find_outage_hours(loads).withColumnRenamed("hour", "due"), "silent-hours"
    )

    affected_posts = null_safe_join(loads, outage_hours, ["due"]).groupBy(
        *POST_KEY, "start", "end", "filename"
    )
    affected_posts = affected_posts.agg(F.min("loaded_at").alias("loaded_at"))
    first_loads = affected_posts.groupBy(*POST_KEY).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    late_posts = null_safe_join(
        affected_posts, first_loads, [*POST_KEY, "loaded_at"], "left_semi"
    )
    late_posts = late_posts.filter(
        F.unix_seconds("loaded_at") >= F.col("end") * HOUR_SECONDS
    )
    file_stats = late_posts.groupBy("start", "filename").agg(
        F.count("*").alias("posts"), F.min("loaded_at").alias("landed_at")
    )
    return null_safe_join(
        outage_hours.filter(F.col("due") == F.col("start")),
        file_stats,
        ["start"],
        "left",
    ).select(
        F.timestamp_seconds(F.col("start") * HOUR_SECONDS).alias("outage_start"),
        F.timestamp_seconds(F.col("end") * HOUR_SECONDS).alias("outage_end"),
        (F.col("end") - F.col("start")).alias("hours"),
        "filename",
        F.coalesce("posts", F.lit(0)).alias("late_posts"),
        "landed_at",
    )
