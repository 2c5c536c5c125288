"""Plans for graph analysis of subreddit mentions and link sharing between authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import networks
from postlake.sources.datasets import post_lake


def subreddit_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subreddits by mentions from other subreddits to identify candidates for tracking."""
    return networks.rank_subreddits_by_mentions(post_lake(spark, data_dir))


def subreddit_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subreddits reachable from the tracked topics in the mention graph, with the nearest topic for each."""
    return networks.discover_subreddits(post_lake(spark, data_dir))


MENTION_LINKS_SQL = r"""
SELECT DISTINCT lower(subreddit) AS source, lower(regexp_extract(after_slash, '^\w+')) AS target
FROM (
    SELECT subreddit, unnest(pieces) AS before_slash, unnest(pieces[2:]) AS after_slash
    FROM (SELECT subreddit, string_split(concat_ws(' ', title, text), '/') AS pieces FROM post_lake)
)
WHERE regexp_matches(before_slash, '\b[rR]$') AND target NOT IN ('', source)
"""

NEAREST_TOPICS_SQL = f"""
WITH RECURSIVE links AS ({MENTION_LINKS_SQL}), reached(subreddit, hops, nearest_topic) USING KEY (subreddit) AS (
    SELECT DISTINCT lower(topic), 0, lower(topic) FROM post_lake WHERE topic IS NOT NULL
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_topic) FROM reached JOIN links ON source = subreddit
    WHERE target NOT IN (SELECT subreddit FROM recurring.reached) GROUP BY target
)
SELECT * FROM reached
"""


def link_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of authors who post the same links, a possible sign of coordinated promotion."""
    return networks.find_link_sharing_groups(post_lake(spark, data_dir))


AUTHOR_GROUPS_SQL = """
WITH RECURSIVE shared AS (SELECT DISTINCT url, user_name FROM post_lake WHERE url <> '' AND user_name <> '[deleted]'),
linked AS (
    SELECT DISTINCT a.user_name, b.user_name AS other
    FROM shared a JOIN shared b ON a.url = b.url AND a.user_name <> b.user_name
), connected(user_name, other) AS (
    SELECT * FROM linked
    UNION
    SELECT c.user_name, l.other FROM connected c JOIN linked l ON l.user_name = c.other
)
SELECT user_name, min(other) AS group_name, count(*) AS group_size FROM connected GROUP BY user_name
"""
