"""Plans for full-text search and word frequency analysis over the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import search, vocabulary
from postlake.plans.common import (
    LAKE_CTE,
    LATEST_CTE,
    POST_KEY_SQL,
    POST_WORDS_SQL,
    TERMS_CTE,
    tokenize_sql,
)
from postlake.schemas import POST_KEY
from postlake.scratch import allocate_output_dir
from postlake.sources.bulk import export_posts, read_bulk
from postlake.sources.datasets import post_lake, read_table
from postlake.sources.word_index import WordIndex


def _read_lake_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return post_lake(spark, data_dir), read_table(spark, data_dir, "saved_searches")


def search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one search document per post to bulk files and read the documents back."""
    output_dir = allocate_output_dir(spark, "bulk")
    export_posts(post_lake(spark, data_dir), output_dir)
    return read_bulk(spark, output_dir).select(
        *POST_KEY, "index_name", "doc_id", "title", "text", "score"
    )


EXPORTED_DOCUMENTS_SQL = f"""
WITH {LATEST_CTE}
SELECT {POST_KEY_SQL}, 'posts' AS index_name, sha256(to_json([{POST_KEY_SQL}])::VARCHAR) AS doc_id, title, text, score FROM latest
"""


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose title or text matches any or all of each saved search's terms."""
    return search.keyword_search(*_read_lake_and_searches(spark, data_dir))


_MATCHES_CTE = f"""{LATEST_CTE}, {TERMS_CTE}, matches AS (
    SELECT search_id, {POST_KEY_SQL}, created_day, score, count(*)::INT AS matched_words
    FROM (SELECT *, unnest(list_distinct({POST_WORDS_SQL})) AS word FROM latest) JOIN terms USING (word)
    GROUP BY ALL HAVING count(*) >= min(needs)
)"""

KEYWORD_MATCHES_SQL = (
    f"WITH {_MATCHES_CTE} SELECT search_id, {POST_KEY_SQL}, matched_words FROM matches"
)


def search_hit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit count, distinct author count and mean score per saved search, topic and creation day."""
    return search.build_hit_timeline(*_read_lake_and_searches(spark, data_dir))


HIT_TIMELINE_SQL = f"""
WITH {_MATCHES_CTE}
SELECT search_id, topic, created_day AS date, count(*) AS posts, count(DISTINCT user_name) AS authors,
    avg(score) AS avg_score
FROM matches GROUP BY ALL
"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts containing each saved search's terms as a phrase and count the occurrences."""
    return search.phrase_search(*_read_lake_and_searches(spark, data_dir))


PHRASE_OCCURRENCES_SQL = f"""
WITH {LATEST_CTE}, fields AS (
    SELECT {POST_KEY_SQL}, unnest([{tokenize_sql("title")}, {tokenize_sql("text")}]) AS used FROM latest
), phrases AS (SELECT search_id, {tokenize_sql("terms")} AS phrase FROM saved_searches)
SELECT search_id, {POST_KEY_SQL},
    sum(len(list_filter(range(len(used)), lambda i: used[i + 1:i + len(phrase)] = phrase)))::INT AS occurrences
FROM fields JOIN phrases ON list_contains(used, phrase[1])
GROUP BY ALL HAVING occurrences > 0
"""


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by BM25 relevance for each saved search."""
    return search.ranked_search(*_read_lake_and_searches(spark, data_dir))


MOST_RELEVANT_POSTS_SQL = f"""
WITH {LATEST_CTE}, {TERMS_CTE}, posts AS (SELECT {POST_KEY_SQL}, {POST_WORDS_SQL} AS used FROM latest), frequencies AS (
    SELECT {POST_KEY_SQL}, length, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT {POST_KEY_SQL}, len(used) AS length, unnest(used) AS word FROM posts) GROUP BY {POST_KEY_SQL}, length, word
), scored AS (
    SELECT search_id, {POST_KEY_SQL}, sum(
        ln(1 + ((SELECT count(*) FROM posts) - n + 0.5) / (n + 0.5))
        * f / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(used)) FROM posts)))
    ) AS relevance
    FROM frequencies JOIN terms USING (word) GROUP BY search_id, {POST_KEY_SQL}
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(relevance, 6) DESC, {POST_KEY_SQL})::INT AS rank,
    {POST_KEY_SQL}, relevance
FROM scored QUALIFY rank <= 10
"""


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index from words to posts and return all of its postings."""
    return WordIndex.build(
        post_lake(spark, data_dir), allocate_output_dir(spark, "word-index")
    ).read()


POSTINGS_SQL = f"""
WITH {LATEST_CTE}, used AS (
    SELECT {POST_KEY_SQL}, true AS is_title, unnest({tokenize_sql("title")}) AS word FROM latest
    UNION ALL
    SELECT {POST_KEY_SQL}, false, unnest({tokenize_sql("text")}) FROM latest
)
SELECT word, {POST_KEY_SQL}, (count(*) FILTER (is_title))::INT AS in_title, (count(*) FILTER (NOT is_title))::INT AS in_text,
    count(*) OVER (PARTITION BY word) AS posts_with_word
FROM used GROUP BY word, {POST_KEY_SQL}
"""


def indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index and run the saved searches against it without rescanning post text."""
    lake_df, searches_df = _read_lake_and_searches(spark, data_dir)
    return WordIndex.build(lake_df, allocate_output_dir(spark, "word-index")).search(
        searches_df
    )


_WORD_USAGE_CTE = f"{LAKE_CTE}, uses AS (SELECT DISTINCT {POST_KEY_SQL}, created_day, unnest({POST_WORDS_SQL}) AS word FROM lake)"


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten words by lift in usage over the previous seven days."""
    return vocabulary.find_trending_words(post_lake(spark, data_dir))


TRENDING_WORDS_SQL = f"""
WITH {_WORD_USAGE_CTE}, daily AS (
    SELECT created_day AS date, word, count(*) AS posts FROM uses WHERE created_day IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(past.posts), 0)::BIGINT AS earlier
    FROM daily today LEFT JOIN daily past ON past.word = today.word AND today.date - past.date BETWEEN 1 AND 7
    WHERE today.posts >= 3 GROUP BY ALL
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY 7 * posts / (earlier + 7) DESC, word)::INT AS rank,
    word, posts, earlier, 7 * posts / (earlier + 7) AS lift
FROM compared QUALIFY rank <= 10
"""


def topic_signature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's ten most significant words relative to the whole lake, as candidates for new keywords."""
    return vocabulary.find_significant_words(post_lake(spark, data_dir))


SIGNATURE_WORDS_SQL = f"""
WITH {_WORD_USAGE_CTE}, sizes AS (
    SELECT topic, count(DISTINCT ({POST_KEY_SQL})) AS size FROM lake WHERE topic IS NOT NULL GROUP BY topic
), shares AS (
    SELECT topic, word, count(*) AS posts, count(*) / size AS f,
        sum(count(*)) OVER (PARTITION BY word) / (SELECT sum(size) FROM sizes) AS b
    FROM uses JOIN sizes USING (topic) GROUP BY topic, word, size
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round((f - b) * f / b, 9) DESC, word)::INT AS rank,
    word, posts, (f - b) * f / b AS significance
FROM shares WHERE posts >= 3 AND f > b QUALIFY rank <= 10
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all tokens, for a word cloud or a stop word list."""
    return vocabulary.find_frequent_words(post_lake(spark, data_dir))


FREQUENT_WORDS_SQL = f"""
SELECT word, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_words
FROM (SELECT unnest({POST_WORDS_SQL}) AS word FROM post_lake) GROUP BY word QUALIFY occurrences * 1000 >= total_words
"""
