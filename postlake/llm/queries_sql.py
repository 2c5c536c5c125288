"""DuckDB reference SQL for selected queries, used by tests to validate results on small tables."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _windows_cte(text_expr: str, width: int) -> str:
    """Build CTEs that pair each document word with the ``passage`` of up to ``width`` words starting at it."""
    return rf"""words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS position, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all({text_expr}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = {width} AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN 0 PRECEDING AND {width - 1} FOLLOWING)
)"""


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_windows_cte(_LOWERCASE_TEXT_SQL, 5)}, shingles AS (
    SELECT DISTINCT doc_id, passage AS shingle FROM windows WHERE is_whole OR position = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL HAVING 100 * count(*) >= 75 * (min(a.size + b.size) - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, (SELECT count(*) FROM links WHERE doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_windows_cte("text", 13)}, judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS removed
    FROM (SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
