"""A persisted inverted index from words to posts, for searching the lake without scanning its text."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import words
from postlake.operators.posts import get_latest_observations
from postlake.operators.relational import (
    broadcast_if_small,
    with_column_computed_once,
    is_broadcastable,
)
from postlake.operators.search import filter_search_matches, explode_search_terms
from postlake.schemas import POST_KEY, to_ddl
from postlake.scratch import materialized
from postlake.sources import files

DEFAULT_BUCKETS = 16

# Session config key for the target size of postings per task, in bytes, and its default.
TASK_BYTES_KEY = "spark.postlake.indexTaskBytes"
_DEFAULT_TASK_BYTES = 128 * 2**20

# Estimated in-memory size of a posting, excluding the post key: a typical word, its counts and the row offsets.
_POSTING_BYTES = 120

# Estimated memory per posting and matching search, across the four hash tables that count a match's distinct words.
_HIT_BYTES = 1024

# Above this many words, most pages are read anyway, so skip predicate pushdown and let the join filter a full scan.
_MAX_PUSHDOWN_WORDS = 10_000

_POSTING_COLUMNS = {
    **dict.fromkeys(("word", *POST_KEY), "string"),
    "in_title": "int",
    "in_text": "int",
}
_WORD_COLUMNS = {"word": "string", "posts_with_word": "bigint"}


def _hash_bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def _estimate_num_tasks(spark: SparkSession, size_bytes: int | None) -> int:
    """Estimate the number of tasks from the data's in-memory size, since Spark only sees its compressed size."""
    required_tasks = math.ceil(
        (size_bytes or 0)
        / int(spark.conf.get(TASK_BYTES_KEY, str(_DEFAULT_TASK_BYTES)))
    )
    return max(required_tasks, spark.sparkContext.defaultParallelism, 2)


def _with_word_count_map(posts: DataFrame, text_col: str) -> DataFrame:
    """Replace a text column with a map of word counts, computed by run-length encoding its sorted words."""
    tokens, bounds = F.col("uses"), F.col("bounds")

    def is_run_boundary(position: Column) -> Column:
        return ~F.get(tokens, position).eqNullSafe(F.get(tokens, position - 1))

    def to_entry(run_end: Column, run_index: Column) -> Column:
        return F.struct(tokens[run_end - 1], run_end - bounds[run_index])

    posts = posts.withColumn("uses", F.sort_array(words(text_col)))
    posts = posts.withColumn(
        "bounds", F.filter(F.sequence(F.lit(0), F.size(tokens)), is_run_boundary)
    )
    return posts.withColumn(
        text_col, F.map_from_entries(F.transform(F.array_remove(bounds, 0), to_entry))
    )


def compute_term_frequencies(lake: DataFrame) -> DataFrame:
    """Return the distinct ``words`` of each post's latest version, with arrays of their title and text counts.

    Words are sorted and counted within each row, since an aggregation would hold the words of every post in a task.
    They are stored as a space-separated string, which takes little more shuffle space than the original text.
    """

    def merge_counts(word: Column, in_title: Column, in_text: Column) -> Column:
        return F.struct(
            F.zeroifnull(in_title).alias("in_title"),
            F.zeroifnull(in_text).alias("in_text"),
        )

    posts = _with_word_count_map(
        _with_word_count_map(get_latest_observations(lake), "title"), "text"
    )
    posts = with_column_computed_once(
        posts, "tally", F.map_entries(F.map_zip_with("title", "text", merge_counts))
    )
    joined_words = F.array_join("tally.key", " ")
    return posts.select(
        *POST_KEY,
        joined_words.alias("words"),
        "tally.value.in_title",
        "tally.value.in_text",
    )


def build_postings(posts: DataFrame) -> DataFrame:
    """Explode :func:`compute_term_frequencies` output into one row per post and word, with title and text counts."""
    counts = F.arrays_zip(F.split("words", " ").alias("word"), "in_title", "in_text")
    return (
        posts.filter(F.col("words") != "")
        .select(*POST_KEY, F.inline(counts))
        .select(*_POSTING_COLUMNS)
    )


def _count_posts_per_word(posts: DataFrame) -> DataFrame:
    """Compute document frequencies from :func:`compute_term_frequencies` output, reading only the ``words`` column."""
    exploded = posts.filter(F.col("words") != "").select(
        F.explode(F.split("words", " ")).alias("word")
    )
    return exploded.groupBy("word").agg(F.count("*").alias("posts_with_word"))


def _join_document_frequencies(postings: DataFrame, counts: DataFrame) -> DataFrame:
    """Add document frequencies using a broadcast or shuffle hash join. A sort-merge join would sort the postings."""
    return postings.drop("bucket").join(
        (
            F.broadcast(counts)
            if is_broadcastable(counts)
            else counts.hint("shuffle_hash")
        ),
        "word",
    )


class WordIndex:
    """An inverted index of postings partitioned by word hash, with a table of document frequencies.

    Each file in a partition holds a sorted range of words, so Parquet statistics let a filtered scan skip irrelevant
    pages. A very common word spans many files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @classmethod
    def build(
        cls, lake: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> WordIndex:
        """Index the latest version of every post in a new directory.

        Postings are many times larger than their posts, so their size determines how many tasks build and sort them.
        A larger lake gets more tasks rather than larger ones. The size is observed while the posts are materialized,
        and document frequencies also come from the posts, so the build never reads the postings back.
        """
        index = cls(lake.sparkSession, path)
        observation = Observation()
        key_bytes = F.octet_length(F.concat_ws("", *POST_KEY)).cast("bigint")
        size_bytes = F.sum(F.size("in_text") * (key_bytes + _POSTING_BYTES)).alias(
            "size"
        )
        with materialized(
            compute_term_frequencies(lake).observe(observation, size_bytes),
            "counted-words",
        ) as posts:
            num_tasks = _estimate_num_tasks(lake.sparkSession, observation.get["size"])
            bucketed = build_postings(
                posts.repartition(num_tasks, *POST_KEY)
            ).withColumn("bucket", _hash_bucket(F.col("word"), buckets))
            partitioned = bucketed.repartitionByRange(
                num_tasks, "bucket", "word", F.xxhash64(*POST_KEY)
            )
            partitioned.sortWithinPartitions("bucket", "word").write.partitionBy(
                "bucket"
            ).parquet(f"{path}/postings")
            _count_posts_per_word(posts).sortWithinPartitions("word").write.parquet(
                f"{path}/words"
            )
        files.write_lines(lake.sparkSession, f"{path}/buckets", [str(buckets)])
        return index

    def read(self) -> DataFrame:
        """Return every posting with its word's document frequency."""
        return _join_document_frequencies(self._postings(), self._counts())

    def lookup(self, word: str) -> DataFrame:
        """Return the postings for a word, matched case-insensitively."""
        term = F.lower(F.lit(word))
        bucket_postings = self._postings().filter(
            F.col("bucket") == _hash_bucket(term, self._buckets)
        )
        return _join_document_frequencies(
            bucket_postings.filter(F.col("word") == term),
            self._counts().filter(F.col("word") == term),
        )

    def search(self, searches: DataFrame) -> DataFrame:
        """Run keyword searches against the indexed lake, using only the postings of the search terms."""
        terms = explode_search_terms(searches)
        postings = self._postings()
        counts = self._counts()
        term_rows = (
            terms.select("word", _hash_bucket(F.col("word"), self._buckets))
            .distinct()
            .take(_MAX_PUSHDOWN_WORDS + 1)
        )
        if len(term_rows) <= _MAX_PUSHDOWN_WORDS:
            is_search_term = F.col("word").isin([row.word for row in term_rows])
            postings = postings.filter(
                F.col("bucket").isin({row[1] for row in term_rows})
            ).filter(is_search_term)
            counts = counts.filter(is_search_term)
        terms = broadcast_if_small(terms)
        size_bytes = (
            counts.join(terms, "word")
            .agg(F.sum(F.col("posts_with_word") * _HIT_BYTES))
            .first()[0]
        )
        # A common word's postings are co-located, so repartition the hits by post key before aggregating to avoid skew.
        num_tasks = _estimate_num_tasks(self._spark, size_bytes)
        return filter_search_matches(
            postings.join(terms, "word").repartition(num_tasks, *POST_KEY), POST_KEY
        )

    @cached_property
    def _buckets(self) -> int:
        return int(self._spark.read.text(f"{self._path}/buckets").first().value)

    def _postings(self) -> DataFrame:
        return self._spark.read.schema(
            to_ddl({**_POSTING_COLUMNS, "bucket": "int"})
        ).parquet(f"{self._path}/postings")

    def _counts(self) -> DataFrame:
        return self._spark.read.schema(to_ddl(_WORD_COLUMNS)).parquet(
            f"{self._path}/words"
        )
