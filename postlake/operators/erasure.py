"""Erase content deleted on the forum. A deletion applies across all topics, so posts are matched on url and ts only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.relational import null_safe_join
from postlake.schemas import DELETED_AUTHOR

_ERASURE_JOIN_KEYS = ["url", "ts"]
_PII_COLUMNS = ("user_name", "title", "text")


def _is_redacted(col_name: str) -> Column:
    return F.col(col_name).eqNullSafe(DELETED_AUTHOR)


def is_marked_deleted() -> Column:
    """Return whether a row has a URL and both its author and text are marked deleted. True for all erased rows."""
    return (
        _is_redacted("user_name")
        & _is_redacted("text")
        & (F.coalesce("url", F.lit("")) != "")
    )


def is_erased() -> Column:
    """Return whether a row is marked deleted and its title is also redacted."""
    return is_marked_deleted() & _is_redacted("title")


def get_deleted_post_keys(lake: DataFrame) -> DataFrame:
    """Return the distinct ``url`` and ``ts`` of posts marked deleted. Broadcast the result in joins if it is small."""
    return lake.filter(is_marked_deleted()).select(*_ERASURE_JOIN_KEYS).distinct()


def find_rows_to_erase(lake: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Return the rows of deleted posts that are not yet fully redacted."""
    return null_safe_join(
        lake.filter(~is_erased()), deleted_keys, _ERASURE_JOIN_KEYS, "left_semi"
    )


def erase(lake: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Return all rows, with the author, title and text of deleted posts replaced by the forum's placeholder."""
    flagged = null_safe_join(
        lake,
        deleted_keys.withColumn("deleted", F.lit(True)),
        _ERASURE_JOIN_KEYS,
        "left",
    )
    redactions = {
        name: F.when(F.col("deleted"), DELETED_AUTHOR).otherwise(F.col(name))
        for name in _PII_COLUMNS
    }
    return flagged.withColumns(redactions).drop("deleted")
