"""Deterministic train/test split for posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether a post is in the test set: the roughly 20% of posts whose ``ts`` ends in 0 or 5.

    Only the creation time is used, so all observations of a story are in the same split, even across topics.
    """
    return F.coalesce(F.right("ts", F.lit(1)).isin("0", "5"), F.lit(False))
