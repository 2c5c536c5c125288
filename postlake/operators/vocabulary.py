"""Word frequency statistics for posts: overall, per day and per topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import NO_WORD, concat_title_and_text, words
from postlake.functions.times import creation_day, creation_seconds
from postlake.operators.relational import null_safe_join, top_k_per_group
from postlake.schemas import POST_KEY
from postlake.scratch import materialize


def compute_document_frequencies(
    lake: DataFrame, group_name: str, group_expr: Column
) -> DataFrame:
    """Count, per group and word, the ``posts`` that contain the word in any observation.

    ``group_expr`` must depend only on the post key. Each distinct text version is tokenized once. Most posts have one
    version and are aggregated map-side; only the tokens of edited posts are shuffled for deduplication. The ``NO_WORD``
    sentinel row holds the group's total post count.
    """
    versions = lake.select(
        *POST_KEY, concat_title_and_text().alias("wording")
    ).distinct()
    edited = versions.groupBy(*POST_KEY).count().filter(F.col("count") > 1)
    distinct_words = F.array_append(F.array_distinct(words("wording")), NO_WORD)
    tokens = (
        null_safe_join(versions, edited, POST_KEY, "left")
        .withColumns({group_name: group_expr, "is_edited": F.col("count").isNotNull()})
        .withColumn("word", F.explode(distinct_words))
        .drop("wording", "count")
    )
    deduplicated = tokens.filter("NOT is_edited").unionByName(
        tokens.filter("is_edited").distinct()
    )
    return deduplicated.groupBy(group_name, "word").agg(F.count("*").alias("posts"))


def filter_frequent_topic_words(counts: DataFrame, min_posts: int) -> DataFrame:
    """Keep words in at least ``min_posts`` of a topic's posts, adding ``word_posts``, ``topic_posts`` and ``all_posts``.

    ``counts`` holds the materialized ``posts`` count per topic and word, including the ``NO_WORD`` sentinel rows.
    """
    is_total = F.col("word") == NO_WORD
    word_totals = counts.groupBy("word").agg(F.sum("posts").alias("word_posts"))
    topic_totals = counts.filter(is_total).select(
        "topic", F.col("posts").alias("topic_posts")
    )
    frequent = null_safe_join(
        counts.filter(~is_total & (F.col("posts") >= min_posts)), word_totals, ["word"]
    )
    total_posts = topic_totals.agg(F.sum("topic_posts")).scalar()
    return null_safe_join(frequent, topic_totals, ["topic"]).withColumn(
        "all_posts", total_posts
    )


def find_trending_words(
    lake: DataFrame, k: int = 10, min_posts: int = 3, baseline_days: int = 7
) -> DataFrame:
    """Return the top ``k`` words per creation day by lift over the preceding ``baseline_days``.

    ``lift`` is the day's document frequency / (baseline daily mean + 1). The smoothing keeps it finite for new words.
    """
    daily = compute_document_frequencies(
        lake.filter(creation_seconds().isNotNull()), "date", creation_day()
    )
    baseline_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    candidates = (
        daily.withColumn(
            "earlier", F.coalesce(F.sum("posts").over(baseline_window), F.lit(0))
        )
        .filter((F.col("posts") >= min_posts) & (F.col("word") != NO_WORD))
        .withColumn(
            "lift", baseline_days * F.col("posts") / (F.col("earlier") + baseline_days)
        )
    )
    top_words = top_k_per_group(
        candidates, ["date"], [F.desc("lift"), F.asc("word")], k
    )
    return top_words.select("date", "rank", "word", "posts", "earlier", "lift")


def find_significant_words(
    lake: DataFrame, k: int = 10, min_posts: int = 3
) -> DataFrame:
    """Return the ``k`` words most overrepresented in each topic relative to all topics combined.

    ``significance`` is the JLH score: the difference between the word's foreground (topic) and background (overall)
    shares times their ratio, so a word must be both common in the topic and rare elsewhere.
    """
    counts = compute_document_frequencies(
        lake.filter(F.col("topic").isNotNull()), "topic", F.col("topic")
    )
    frequent = filter_frequent_topic_words(
        materialize(counts, "topic-words"), min_posts
    )
    fg_rate = F.col("posts") / F.col("topic_posts")
    bg_rate = F.col("word_posts") / F.col("all_posts")
    candidates = frequent.filter(fg_rate > bg_rate).withColumn(
        "significance", (fg_rate - bg_rate) * fg_rate / bg_rate
    )
    top_words = top_k_per_group(
        candidates, ["topic"], [F.round("significance", 9).desc(), F.asc("word")], k
    )
    return top_words.select("topic", "rank", "word", "posts", "significance")


def find_frequent_words(lake: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return words making up at least ``1 / inverse_support`` of the tokens in all observations, with the token total.

    Counts are exact. Each task first counts space-delimited chunks, which is cheaper than full tokenization, and
    shuffles only those counts. Each distinct chunk is then tokenized once.
    """
    chunks = (
        lake.select(F.explode(F.split(concat_title_and_text(), " ")).alias("piece"))
        .groupBy("piece")
        .count()
    )
    counts = (
        chunks.withColumn("word", F.explode(words("piece")))
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts = counts.withColumn("total_words", counts.agg(F.sum("count")).scalar())
    frequent = counts.filter(F.col("count") * inverse_support >= F.col("total_words"))
    return frequent.select("word", F.col("count").alias("occurrences"), "total_words")
