"""Build the collectors' poll requests and measure the health and coverage of the responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.numbers import whole_seconds
from postlake.functions.text import COMMUNITY_PREFIX
from postlake.functions.times import HOUR_SECONDS, fits_timestamp, utc_day
from postlake.operators.listings import explode_hits, with_children
from postlake.operators.relational import (
    broadcast_if_small,
    null_safe_join,
    create_local_df,
)
from postlake.schemas import PAGE_SIZE, RUN_COLUMNS
from postlake.scratch import materialize


def _split_run_keywords(override: str | None = None) -> Column:
    """Split a run's keywords on commas, preserving whitespace, empty entries and duplicates."""
    return F.split(F.coalesce(F.lit(override), "keyword_override", "keywords"), ",")


def create_hourly_run(spark: SparkSession, keywords: str, now: datetime) -> DataFrame:
    """Create a run for a collector with no runs table. Its ID is the epoch hour, so a restart resumes the same run."""
    run = {
        "run_id": int(now.timestamp()) // HOUR_SECONDS,
        "started_at": now,
        "keywords": keywords,
    }
    return create_local_df(spark, RUN_COLUMNS, [run])


def explode_run_topics(runs: DataFrame, keywords: str | None = None) -> DataFrame:
    """Return each run's searches in list order. Comma-separated ``keywords`` override every run's own list."""
    run_topics = runs.select(
        "run_id", F.posexplode(_split_run_keywords(keywords)).alias("position", "topic")
    )
    return run_topics.withColumn(
        "search_term", F.concat(F.lit(COMMUNITY_PREFIX), "topic")
    )


def build_poll_requests(runs: DataFrame, keywords: str | None = None) -> DataFrame:
    """Return one row per run and distinct keyword, with the run's start time."""
    return runs.select(
        "run_id",
        "started_at",
        F.explode(F.array_distinct(_split_run_keywords(keywords))).alias("topic"),
    )


def flag_requested_responses(
    responses: DataFrame, runs: DataFrame | None, keywords: str | None = None
) -> DataFrame:
    """Flag responses as ``requested`` if their topic is one of their run's keywords.

    Without ``runs``, match against ``keywords``. If neither is given, flag every response.
    """
    if runs is None:
        return responses.withColumn(
            "requested",
            F.lit(keywords is None or F.col("topic").isin(keywords.split(","))),
        )
    # Run IDs increase over time, so this range filter lets the scan skip most of a large runs table.
    min_run_id, max_run_id = responses.agg(F.min("run_id"), F.max("run_id")).first()
    requests = build_poll_requests(
        runs.filter(F.col("run_id").between(min_run_id, max_run_id)), keywords
    )
    requests = broadcast_if_small(
        requests.select("run_id", "topic", F.lit(True).alias("requested"))
    )
    return responses.join(requests, ["run_id", "topic"], "left").fillna(
        {"requested": False}
    )


def compute_poll_health(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count requests (total, unanswered), responses (total, failed, empty, full) and hits per keyword and day."""
    hit_count = F.array_size("children")
    metrics = {
        "responses": F.count("*"),
        "failed": F.count_if(hit_count.isNull()),
        "empty_pages": F.count_if(hit_count == 0),
        "full_pages": F.count_if(hit_count >= PAGE_SIZE),
        "hits": F.sum(hit_count),
    }
    response_stats = (
        with_children(responses, ["created"])
        .groupBy("run_id", "topic")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        build_poll_requests(runs)
        .join(response_stats, ["run_id", "topic"], "left")
        .groupBy("topic", utc_day("started_at").alias("date"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("responses").isNull()).alias("unanswered"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics),
        )
    )


def find_coverage_gaps(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Find full pages whose oldest hit is newer than every hit the collector previously fetched for the topic.

    Posts created in the gap did not fit on the page and were never collected. A gap with a bound outside the
    timestamp range is still reported, with its response ID and duration.
    """
    created = F.col("children.created")
    pages = with_children(responses, ["created"]).select(
        "response_id",
        "run_id",
        "topic",
        "fetched_at",
        F.unix_seconds("fetched_at").alias("second"),
        (F.array_size("children") >= PAGE_SIZE).alias("is_full"),
        whole_seconds(F.array_min(created)).alias("oldest"),
        whole_seconds(F.array_max(created)).alias("newest"),
    )
    pages = pages.filter(F.col("newest").isNotNull()).join(
        runs.select("run_id", "collector_id"), "run_id"
    )
    pages = materialize(pages, "pages")

    # Compute the running maximum within one-second buckets, then across them, so no task sorts all rows of a hot key.
    series_keys = ["collector_id", "topic"]
    bucket_keys = ["collector_id", "topic", "second"]
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_buckets_max = (
        pages.groupBy(*bucket_keys)
        .agg(F.max("newest").alias("newest"))
        .select(
            *bucket_keys,
            F.max("newest")
            .over(preceding.partitionBy(*series_keys).orderBy("second"))
            .alias("seen"),
        )
    )
    in_bucket_max = F.max("newest").over(
        preceding.partitionBy(*bucket_keys).orderBy("fetched_at", "response_id")
    )
    full_pages = (
        pages.withColumn("just_seen", in_bucket_max)
        .filter("is_full")
        .join(prior_buckets_max, bucket_keys)
    )

    gap_start = F.greatest("seen", "just_seen")
    gap_end = F.col("oldest")
    return full_pages.filter(gap_end > gap_start).select(
        "response_id",
        *series_keys,
        F.timestamp_seconds(F.when(fits_timestamp(gap_start), gap_start)).alias(
            "gap_start"
        ),
        F.timestamp_seconds(F.when(fits_timestamp(gap_end), gap_end)).alias("gap_end"),
        F.try_subtract(gap_end, gap_start).alias("gap_seconds"),
    )


def match_topics(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Match hits to tracked keywords, ignoring case, by subreddit or by ``r/<keyword>`` in the title or text.

    Mentions don't require a word boundary. To avoid a cross join of keywords and hits, the text after each ``r/`` is
    truncated to every distinct keyword length, and the resulting prefixes are equi-joined to the keywords.
    """
    topics = (
        build_poll_requests(runs)
        .filter(F.col("topic") != "")
        .select("topic", F.lower("topic").alias("name"))
        .distinct()
    )
    topics = materialize(topics, "keywords")
    # Safe to collect for any number of keywords: n distinct lengths require a keyword of at least n characters.
    lengths = sorted(topics.agg(F.collect_set(F.length("name"))).first()[0]) or [1]

    # Keywords can't contain commas, so a comma is a safe delimiter between title and text.
    search_text = F.lower(F.concat_ws(",", "title", "selftext"))
    after_prefix = F.regexp_extract_all(
        search_text, F.lit(f"{COMMUNITY_PREFIX}(?=([^,]{{1,{lengths[-1]}}}))"), 1
    )
    hit_cols = ["response_id", "position", "url"]
    candidates = explode_hits(
        responses, ["title", "selftext", "subreddit", "url"]
    ).select(
        *hit_cols,
        F.posexplode(F.concat(F.array(F.lower("subreddit")), after_prefix)).alias(
            "place", "found"
        ),
    )
    is_subreddit = F.col("place") == 0
    prefix_lengths = F.when(is_subreddit, F.array(F.length("found"))).otherwise(
        F.lit(lengths)
    )
    prefixes = (
        candidates.withColumn("length", F.explode(prefix_lengths))
        .filter(F.col("length") <= F.length("found"))
        .select(*hit_cols, "place", F.left("found", "length").alias("name"))
    )
    return (
        null_safe_join(prefixes, broadcast_if_small(topics), ["name"])
        .groupBy("response_id", "position", "topic", "url")
        .agg(
            F.bool_or(is_subreddit).alias("by_subreddit"),
            F.bool_or(~is_subreddit).alias("by_mention"),
        )
    )
