"""Plans that reduce observations to post-level results: latest state, history and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import posts
from postlake.plans.common import LAKE_CTE, POST_KEY_SQL
from postlake.sources.datasets import post_lake


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation and the observation count for each post."""
    return posts.get_latest_posts(post_lake(spark, data_dir))


LATEST_POSTS_SQL = f"""
WITH {LAKE_CTE}
SELECT {POST_KEY_SQL}, count(*) OVER (PARTITION BY {POST_KEY_SQL}) AS sightings, loaded_at, score, title, text, vote_ratio, subreddit
FROM lake
QUALIFY row_number() OVER (
    PARTITION BY {POST_KEY_SQL} ORDER BY loaded_at DESC, score DESC, title DESC, text DESC, vote_ratio DESC, subreddit DESC
) = 1
"""


def newest_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 newest posts per topic."""
    return posts.get_newest_posts_per_topic(post_lake(spark, data_dir))


NEWEST_PER_TOPIC_SQL = f"""
WITH {LAKE_CTE}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY created DESC, {POST_KEY_SQL})::INT AS rank, url, user_name, ts,
    make_timestamp(created * 1000000) AS created_at
FROM (SELECT DISTINCT {POST_KEY_SQL}, created FROM lake WHERE topic IS NOT NULL AND created IS NOT NULL) QUALIFY rank <= 100
"""


def top_posts_per_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five posts by peak score per topic and creation day, for a daily digest."""
    return posts.get_top_posts_per_topic_day(post_lake(spark, data_dir))


TOP_POSTS_SQL = f"""
WITH {LAKE_CTE}, peaks AS (
    SELECT {POST_KEY_SQL}, created_day AS date, max(score) AS peak_score
    FROM lake WHERE topic IS NOT NULL AND created IS NOT NULL AND score IS NOT NULL GROUP BY ALL
)
SELECT topic, date, row_number() OVER (PARTITION BY topic, date ORDER BY peak_score DESC, {POST_KEY_SQL})::INT AS rank,
    url, user_name, ts, peak_score
FROM peaks QUALIFY rank <= 5
"""


def distinct_post_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repeated polling inflates the counts and biases the mean score per topic."""
    return posts.compute_distinct_post_statistics(post_lake(spark, data_dir))


DISTINCT_POST_STATISTICS_SQL = f"""
SELECT topic, count(*) AS sightings, count(*) FILTER (is_peak) AS posts, sightings / posts AS repeat_factor,
    avg(score) AS avg_score, avg(score) FILTER (is_peak) AS avg_peak_score
FROM (SELECT *, row_number() OVER (PARTITION BY {POST_KEY_SQL} ORDER BY score DESC) = 1 AS is_peak FROM post_lake)
GROUP BY topic
"""


def score_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each post's score changed across its observations."""
    return posts.compute_score_trajectories(post_lake(spark, data_dir))


SCORE_TRAJECTORIES_SQL = f"""
WITH {LAKE_CTE}, readings AS (
    SELECT {POST_KEY_SQL}, loaded_at, max(score) AS score
    FROM lake WHERE loaded_at IS NOT NULL AND score IS NOT NULL GROUP BY ALL
)
SELECT {POST_KEY_SQL}, count(*) AS readings, min(loaded_at) AS first_at, first(score ORDER BY loaded_at) AS first_score,
    max(loaded_at) AS last_at, last(score ORDER BY loaded_at) AS last_score,
    first(loaded_at ORDER BY score DESC, loaded_at) AS peak_at, max(score) AS peak_score,
    (last_score::DOUBLE - first_score) / (nullif(epoch_us(last_at) - epoch_us(first_at), 0) / 3.6e9) AS gain_per_hour
FROM readings GROUP BY {POST_KEY_SQL}
"""


def post_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each post's title and text, capturing edits, removals and restorations."""
    return posts.build_post_revisions(post_lake(spark, data_dir))


POST_REVISIONS_SQL = f"""
WITH {LAKE_CTE}, wordings AS (
    SELECT * FROM lake WHERE loaded_at IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {POST_KEY_SQL}, loaded_at ORDER BY title DESC, text DESC) = 1
), changes AS (
    SELECT * FROM wordings
    QUALIFY [title, text] IS DISTINCT FROM lag([title, text]) OVER (PARTITION BY {POST_KEY_SQL} ORDER BY loaded_at)
)
SELECT {POST_KEY_SQL}, row_number() OVER in_order::INT AS revision, title, text, loaded_at AS valid_from,
    lead(loaded_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY {POST_KEY_SQL} ORDER BY loaded_at)
"""
