"""Predict a post's topic from its text.

The model is a table of word weights. It is trained by aggregation and applied with a join, so neither the vocabulary
nor the set of topics has to fit in one machine's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import NO_WORD, words
from postlake.operators.posts import POST_GROUP_KEYS, get_longest_post_texts
from postlake.operators.relational import broadcast_if_small
from postlake.operators.vocabulary import filter_frequent_topic_words
from postlake.scratch import materialize


def _explode_post_words(lake: DataFrame) -> DataFrame:
    distinct_words = F.array_append(F.array_distinct(words("wording")), NO_WORD)
    return get_longest_post_texts(lake).select(
        *POST_GROUP_KEYS, F.explode(distinct_words).alias("word")
    )


def train_classifier(
    lake: DataFrame, path: str, min_excess: float = 0.05, smoothing: float = 2.0
) -> None:
    """Train on posts with a non-null topic and write ``(word, topic, weight)`` to a new directory.

    A word's excess for a topic is the topic's share of posts containing the word minus its share of all posts, shrunk
    for rare words. The weight is the squared excess. An excess below ``min_excess``, or based on a single post, is
    dropped as noise; this also keeps the model sparse, since a word's excesses sum to less than 1.
    """
    post_words = _explode_post_words(lake.filter(F.col("topic").isNotNull()))
    counts = materialize(
        post_words.groupBy("topic", "word").agg(F.count("*").alias("posts")),
        "topic-words",
    )
    expected = F.col("word_posts") * (F.col("topic_posts") / F.col("all_posts"))
    excess = (F.col("posts") - expected) / (F.col("word_posts") + smoothing)
    informative_words = filter_frequent_topic_words(counts, min_posts=2).filter(
        excess >= min_excess
    )
    # Store weights as integer millionths so that sums, and therefore ties, don't depend on summation order.
    weights = informative_words.select(
        "word", "topic", F.ceil(F.pow(excess, 2) * 1e6).alias("weight")
    )

    # Every post has the NO_WORD sentinel. Its single zero weight selects the most common topic if no real word matches.
    fallback_topic = (
        counts.filter(F.col("word") == NO_WORD)
        .orderBy(F.desc("posts"), "topic")
        .limit(1)
    )
    weights.union(fallback_topic.select("word", "topic", F.lit(0))).write.parquet(path)


def predict_topics(lake: DataFrame, path: str) -> DataFrame:
    """Return each post's ``predicted_topic``: the topic with the highest total word weight in the model at ``path``."""
    weights = lake.sparkSession.read.parquet(path).withColumnRenamed(
        "topic", "predicted_topic"
    )
    grouped_weights = (
        _explode_post_words(lake)
        .join(broadcast_if_small(weights), "word")
        .groupBy(*POST_GROUP_KEYS, "predicted_topic")
    )
    topic_scores = grouped_weights.agg(F.sum("weight").alias("evidence"))
    best_topic = F.min(F.struct(-F.col("evidence"), "predicted_topic"))[
        "predicted_topic"
    ]
    return (
        topic_scores.groupBy(*POST_GROUP_KEYS)
        .agg(best_topic.alias("predicted_topic"))
        .drop("post_hash")
    )
