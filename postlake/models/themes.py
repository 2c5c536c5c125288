"""Cluster posts into themes, within and across topics, using spherical k-means over hashed TF-IDF vectors.

All words are feature-hashed, so the model has a fixed size regardless of vocabulary size.
Theme keywords are extracted afterwards from exact counts of the unhashed words.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, IDFModel
from pyspark.ml.linalg import Vector, Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import words
from postlake.operators.posts import get_longest_post_texts
from postlake.operators.relational import top_k_per_group, union_all
from postlake.schemas import POST_KEY
from postlake.scratch import materialize

_MIN_POSTS_PER_THEME = 5
# Weight for words that don't discriminate between themes. It only matters for posts with no informative words.
_UNINFORMATIVE_WORD_WEIGHT = 1e-3


def _compute_idf_weights(idf_model: IDFModel, num_themes: int) -> Vector:
    """Return IDF weights, downweighting words in only one post or in more than four average themes or half the lake."""
    idf = idf_model.idf.toArray()
    num_docs = idf_model.numDocs
    doc_freq = np.rint((num_docs + 1) / np.exp(idf) - 1)
    is_informative = (doc_freq > 1) & (doc_freq <= num_docs * min(4 / num_themes, 0.5))
    return Vectors.dense(np.where(is_informative, idf, _UNINFORMATIVE_WORD_WEIGHT))


def _cluster_posts(
    posts: DataFrame, num_themes: int, num_features: int, tolerance: float, seed: int
) -> DataFrame:
    num_themes = min(num_themes, posts.count() // _MIN_POSTS_PER_THEME)
    if num_themes < 2:
        return posts.withColumn("theme", F.lit(0))
    term_counts = HashingTF(
        numFeatures=num_features, inputCol="words", outputCol="counts"
    ).transform(posts)
    weights = _compute_idf_weights(
        IDF(inputCol="counts", outputCol="weighted").fit(term_counts), num_themes
    )
    vectors = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    ).transform(term_counts)
    kmeans = KMeans(
        k=num_themes,
        distanceMeasure="cosine",
        maxIter=2**31 - 1,
        tol=tolerance,
        seed=seed,
    )
    return (
        kmeans.setPredictionCol("theme")
        .fit(vectors)
        .transform(vectors)
        .select(*posts.columns, "theme")
    )


def _extract_theme_keywords(clustered_posts: DataFrame, num_keywords: int) -> DataFrame:
    """Return each theme's ``theme_words``: the words most overrepresented in its posts relative to other posts."""
    sizes = dict(clustered_posts.groupBy("theme").count().collect())
    theme_size = F.lit(
        [sizes.get(theme, 0) for theme in range(max(sizes, default=0) + 1)]
    )[F.col("theme")]
    counts = (
        clustered_posts.select(
            "theme", F.explode(F.array_distinct("words")).alias("word")
        )
        .groupBy("theme", "word")
        .count()
    )
    counts = counts.withColumn(
        "elsewhere", F.sum("count").over(Window.partitionBy("word")) - F.col("count")
    )
    share = F.col("count") / theme_size
    other_share = (F.col("elsewhere") + 1) / F.greatest(
        sum(sizes.values()) - theme_size + 1, F.lit(2)
    )
    order = [((share - other_share) * F.log(share / other_share)).desc(), F.col("word")]
    top_words = top_k_per_group(
        counts.filter(share > other_share), ["theme"], order, num_keywords
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("theme").agg(
        F.array_join(ranked_words, " ").alias("theme_words")
    )


def discover_themes(
    lake: DataFrame,
    num_themes: int = 32,
    num_features: int = 2**16,
    num_keywords: int = 8,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Return every post with its cluster id, ``theme``, and that theme's top keywords, ``theme_words``.

    Only the text is used, never the topic, and ``theme`` is null only for posts with no words. A small lake gets fewer
    themes. Clustering runs until no centroid moves by a cosine distance of more than ``tolerance``.
    """
    posts = materialize(
        get_longest_post_texts(lake).select(*POST_KEY, words("wording").alias("words")),
        "post-words",
    )
    has_words = F.size("words") > 0
    clustered_posts = materialize(
        _cluster_posts(
            posts.filter(has_words), num_themes, num_features, tolerance, seed
        ),
        "post-themes",
    )
    with_keywords = clustered_posts.join(
        F.broadcast(_extract_theme_keywords(clustered_posts, num_keywords)),
        "theme",
        "left",
    )
    return union_all([with_keywords, posts.filter(~has_words)]).select(
        *POST_KEY, "theme", "theme_words"
    )
