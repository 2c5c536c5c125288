"""Keyword, phrase and relevance-ranked matching of saved searches against posts.

Each search type uses one equi-join between post tokens and search terms, so its cost doesn't multiply with the
number of searches. Small sets of searches are broadcast to avoid shuffling the post tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import NO_WORD, concat_title_and_text, words
from postlake.functions.times import creation_day
from postlake.operators.posts import (
    POST_GROUP_KEYS,
    get_latest_observations,
    build_post_ordering,
)
from postlake.operators.relational import (
    broadcast_if_small,
    null_safe_join,
    top_k_per_group,
)
from postlake.schemas import POST_KEY
from postlake.scratch import materialize


def explode_search_terms(searches: DataFrame) -> DataFrame:
    """Return one row per search and distinct term, with the number of terms required for a match in ``needs``."""
    tokenized = searches.select(
        "search_id", "match_mode", F.array_distinct(words("terms")).alias("words")
    )
    min_matches = F.when(F.col("match_mode") == "all", F.size("words")).otherwise(1)
    return tokenized.select(
        "search_id", min_matches.alias("needs"), F.explode("words").alias("word")
    )


def filter_search_matches(
    term_matches: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return search-document pairs with enough ``matched_words``, given tokens joined to :func:`explode_search_terms`."""
    counts = term_matches.groupBy(*key_cols, "search_id", "needs").agg(
        F.count_distinct("word").alias("matched_words")
    )
    matches = counts.filter(F.col("matched_words") >= F.col("needs"))
    return matches.select("search_id", *key_cols, F.col("matched_words").cast("int"))


def match_documents(
    documents: DataFrame, searches: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Match searches against each document's title and text. ``key_cols`` uniquely identify a document."""
    tokens = documents.select(
        *key_cols, F.explode(words(concat_title_and_text())).alias("word")
    )
    return filter_search_matches(
        tokens.join(broadcast_if_small(explode_search_terms(searches)), "word"),
        key_cols,
    )


def keyword_search(lake: DataFrame, searches: DataFrame) -> DataFrame:
    """Find posts whose latest title and text contain all of a search's terms in ``all`` mode, or any term otherwise."""
    return match_documents(
        get_latest_observations(lake), searches, POST_GROUP_KEYS
    ).drop("post_hash")


def build_hit_timeline(lake: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute the matching post count, distinct authors and mean score per search, topic and creation day."""
    matches = match_documents(
        get_latest_observations(lake), searches, [*POST_GROUP_KEYS, "score"]
    )
    return matches.groupBy("search_id", "topic", creation_day().alias("date")).agg(
        F.count("*").alias("posts"),
        F.count_distinct("user_name").alias("authors"),
        F.avg("score").alias("avg_score"),
    )


def phrase_search(lake: DataFrame, searches: DataFrame) -> DataFrame:
    """Count occurrences of each search phrase in a post's latest title or text, including overlapping ones.

    A token matching phrase offset n implies a start n positions earlier. The phrase occurs where all offsets agree.
    """
    phrases = searches.select("search_id", words("terms").alias("phrase"))
    terms = phrases.select(
        "search_id",
        F.size("phrase").alias("length"),
        F.posexplode("phrase").alias("nth", "word"),
    )
    token_array = F.concat(words("title"), F.array(F.lit(NO_WORD)), words("text"))
    tokens = get_latest_observations(lake).select(
        *POST_GROUP_KEYS, F.posexplode(token_array).alias("place", "word")
    )
    start = F.col("place") - F.col("nth")
    candidates = (
        tokens.join(broadcast_if_small(terms), "word")
        .groupBy(*POST_GROUP_KEYS, "search_id", "length", start)
        .count()
    )
    matches = (
        candidates.filter(F.col("count") == F.col("length"))
        .groupBy(*POST_GROUP_KEYS, "search_id")
        .count()
    )
    return matches.select(
        "search_id", *POST_KEY, F.col("count").cast("int").alias("occurrences")
    )


def ranked_search(
    lake: DataFrame, searches: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top ``k`` posts per search by BM25, with term saturation ``k1`` and length normalization ``b``."""
    terms = explode_search_terms(searches).select("search_id", "word")
    # Append a NO_WORD sentinel to every post, so the same pass yields the corpus size and mean document length.
    vocabulary = terms.select(
        F.explode(F.array("word", F.lit(NO_WORD))).alias("word")
    ).distinct()
    posts = get_latest_observations(lake).select(
        *POST_GROUP_KEYS, words(concat_title_and_text()).alias("words")
    )
    tokens = posts.withColumn("length", F.size("words")).select(
        *POST_GROUP_KEYS,
        "length",
        F.explode(F.array_append("words", NO_WORD)).alias("word"),
    )
    matched = null_safe_join(
        tokens, broadcast_if_small(vocabulary), ["word"], "left_semi"
    )
    term_freqs = materialize(
        matched.groupBy(*POST_GROUP_KEYS, "length", "word").count().drop("post_hash"),
        "frequencies",
    )

    is_sentinel = F.col("word") == NO_WORD
    num_docs, avg_doc_length = (
        term_freqs.filter(is_sentinel).agg(F.count("*"), F.avg("length")).first()
    )
    hits = term_freqs.filter(~is_sentinel)
    doc_freq = F.count("*")
    idf = hits.groupBy("word").agg(
        F.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    length_norm = k1 * (1 - b + b * F.col("length") / (avg_doc_length or 1.0))
    scored = (
        null_safe_join(hits, broadcast_if_small(terms.join(idf, "word")), ["word"])
        .groupBy("search_id", *POST_KEY)
        .agg(
            F.sum(
                F.col("rarity") * F.col("count") / (F.col("count") + length_norm)
            ).alias("relevance")
        )
    )
    # Round to six decimals so floating-point summation order doesn't break ties between equally relevant posts.
    top_posts = top_k_per_group(
        scored, ["search_id"], build_post_ordering(F.round("relevance", 6).desc()), k
    )
    return top_posts.select("search_id", "rank", *POST_KEY, "relevance")
