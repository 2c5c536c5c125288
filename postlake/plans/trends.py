"""Plans for analyzing topic, subreddit and author trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import audience, topics
from postlake.plans.common import LAKE_CTE, POST_KEY_SQL
from postlake.sources.datasets import post_lake


def load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency per topic, measured from a post's creation to its first load."""
    return topics.compute_load_lag(post_lake(spark, data_dir))


LOAD_LAG_SQL = f"""
WITH {LAKE_CTE}, lags AS (
    SELECT topic, floor(epoch(min(loaded_at)))::BIGINT - created AS lag FROM lake GROUP BY {POST_KEY_SQL}, created
)
SELECT topic, count(*) AS posts, list(lag ORDER BY lag)[ceil(count(*) / 2)::BIGINT] AS median_seconds,
    list(lag ORDER BY lag)[ceil(95 * count(*) / 100)::BIGINT] AS p95_seconds, max(lag) AS max_seconds,
    count(*) FILTER (lag > 86400) AS late_posts
FROM lags WHERE lag IS NOT NULL GROUP BY topic
"""


def topic_subreddit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subreddit distribution of the posts returned by each topic's site-wide search."""
    return topics.compute_subreddit_distribution(post_lake(spark, data_dir))


SUBREDDIT_MIX_SQL = f"""
SELECT *, posts / sum(posts) OVER (PARTITION BY topic) AS share, lower(subreddit) = lower(topic) AS namesake
FROM (
    SELECT topic, subreddit, count(DISTINCT ({POST_KEY_SQL})) AS posts
    FROM post_lake WHERE topic IS NOT NULL AND subreddit IS NOT NULL GROUP BY topic, subreddit
)
"""


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard similarity for topic pairs that fetch the same posts and therefore double-count them."""
    return topics.compute_topic_overlap(post_lake(spark, data_dir))


TOPIC_OVERLAP_SQL = """
WITH stories AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS size
    FROM (SELECT DISTINCT topic, to_json([url, user_name, ts]) AS story FROM post_lake WHERE url IS NOT NULL)
)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM stories a JOIN stories b ON a.story = b.story AND a.topic < b.topic GROUP BY a.topic, b.topic, a.size, b.size
"""


def topic_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a topic's new post count spikes above its baseline from the previous seven days."""
    return topics.detect_volume_spikes(post_lake(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH {LAKE_CTE}, hourly AS (
    SELECT topic, created // 3600 AS hour, count(DISTINCT ({POST_KEY_SQL})) AS posts
    FROM lake WHERE topic IS NOT NULL AND created IS NOT NULL GROUP BY topic, hour
), candidates AS (SELECT *, unnest(range(hour - 168, hour)) AS earlier FROM hourly WHERE posts >= 5)
SELECT c.topic, make_timestamp(c.hour * 3600000000) AS hour_start, c.posts,
    avg(coalesce(past.posts, 0)) AS baseline_mean, stddev_pop(coalesce(past.posts, 0)) AS baseline_stddev
FROM candidates c LEFT JOIN hourly past ON past.topic = c.topic AND past.hour = c.earlier
GROUP BY c.topic, c.hour, c.posts HAVING c.posts > baseline_mean + 3 * baseline_stddev
"""


def subscriber_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily subscriber counts per subreddit, forward-filling days with no observation."""
    return audience.subscriber_growth(post_lake(spark, data_dir))


SUBSCRIBER_SERIES_SQL = f"""
WITH {LAKE_CTE}, seen AS (
    SELECT subreddit, load_day,
        last(subreddit_subscriber_count ORDER BY loaded_at, subreddit_subscriber_count) AS subscribers
    FROM lake WHERE loaded_at IS NOT NULL AND subreddit IS NOT NULL AND subreddit_subscriber_count IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT subreddit, unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS date
    FROM seen GROUP BY subreddit
)
SELECT c.subreddit, date, date = load_day AS observed, subscribers,
    subscribers::BIGINT - lag(subscribers) OVER (PARTITION BY c.subreddit ORDER BY date) AS daily_change
FROM calendar c ASOF JOIN seen ON c.subreddit = seen.subreddit AND date >= load_day
"""


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new authors."""
    return audience.author_retention(post_lake(spark, data_dir))


AUTHOR_RETENTION_SQL = f"""
WITH {LAKE_CTE}, active AS (
    SELECT DISTINCT user_name, date_trunc('week', created_day)::DATE AS week
    FROM lake WHERE created IS NOT NULL AND user_name <> '[deleted]'
), cohorts AS (
    SELECT user_name, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS size
    FROM active GROUP BY user_name
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS authors,
    count(*) / min(size) AS retention
FROM active JOIN cohorts USING (user_name) GROUP BY ALL
"""
