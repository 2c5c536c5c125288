"""Network analysis of subreddits that mention each other and authors who post the same URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import mentions, concat_title_and_text
from postlake.operators.graphs import (
    connected_components,
    find_nearest_sources,
    compute_page_rank,
)
from postlake.operators.relational import null_safe_join
from postlake.schemas import DELETED_AUTHOR


def build_mention_edges(lake: DataFrame) -> DataFrame:
    """Build one edge from each subreddit to every other subreddit its posts mention. Names are lowercased."""
    subreddit_posts = lake.filter(F.col("subreddit").isNotNull())
    mention_pairs = subreddit_posts.select(
        "subreddit", F.explode(mentions(concat_title_and_text())).alias("name")
    )
    edges = mention_pairs.select(
        F.lower("subreddit").alias("source"), F.lower("name").alias("target")
    )
    return edges.filter(F.col("source") != F.col("target")).distinct()


def rank_subreddits_by_mentions(lake: DataFrame) -> DataFrame:
    """Return each subreddit's in-degree (``mentioned_by``) and PageRank (``influence``) in the mention graph."""
    return compute_page_rank(build_mention_edges(lake)).toDF(
        "subreddit", "mentioned_by", "influence"
    )


def discover_subreddits(lake: DataFrame) -> DataFrame:
    """Return the subreddits reachable from tracked topics via mentions, each with its hop count and nearest topic."""
    sources = (
        lake.filter(F.col("topic").isNotNull())
        .select(F.lower("topic").alias("node"))
        .distinct()
    )
    return find_nearest_sources(build_mention_edges(lake), sources).toDF(
        "subreddit", "hops", "nearest_topic"
    )


def find_link_sharing_groups(lake: DataFrame) -> DataFrame:
    """Find groups of two or more authors who are connected, directly or transitively, by posting the same URL.

    Each author of a URL is linked only to its minimum user name, which connects them all with one edge per author.
    """
    url_authors = lake.filter(
        (F.col("url") != "") & (F.col("user_name") != DELETED_AUTHOR)
    )
    url_authors = url_authors.select(
        "url", F.col("user_name").alias("source")
    ).distinct()
    hubs = url_authors.groupBy("url").agg(
        F.min("source").alias("target"), F.count("*").alias("authors")
    )
    edges = null_safe_join(
        url_authors, hubs.filter(F.col("authors") > 1), ["url"]
    ).select("source", "target")
    members = connected_components(edges).toDF("user_name", "group_name")
    group_sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return null_safe_join(members, group_sizes, ["group_name"])
