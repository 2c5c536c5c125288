"""Deterministic surrogate keys for posts and their content, which have no ids in the source data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.schemas import POST_KEY


def hash_columns(*column_names: str) -> Column:
    """Return the SHA-256 hash of the columns, serialized as a JSON array to distinguish nulls from empty strings."""
    return F.sha2(
        F.to_json(F.array(*(F.col(name).cast("string") for name in column_names))), 256
    )


def post_id() -> Column:
    """Return a post's document id, which is the same whether ``ts`` is numeric (messages) or a string (the lake)."""
    return hash_columns(*POST_KEY)
