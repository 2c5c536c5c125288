"""Additive aggregates for the five statistics tables, computed in one pass and mergeable across inputs by summing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.times import load_day, utc_day
from postlake.operators.messages import decode_messages

# ``grain`` lists the dimensions a row is grouped by. The remaining dimensions are null.
TOTAL_KEYS = ("grain", "date", "user_name", "topic")
TOTAL_COLUMNS = {
    "grain": "string",
    "date": "date",
    "user_name": "string",
    "topic": "string",
    "rows": "bigint",
    "score_sum": "double",
    "scored_rows": "bigint",
}

_DIMENSIONS = TOTAL_KEYS[1:]
_GRAINS = (["user_name"], ["date"], ["date", "user_name"], ["topic"])


def _totals(df: DataFrame) -> DataFrame:
    grain = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in _DIMENSIONS)
    )
    grouped = df.select(*_DIMENSIONS, "score").groupingSets(_GRAINS, *_DIMENSIONS)
    return grouped.agg(
        grain.alias("grain"),
        F.count("*").alias("rows"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored_rows"),
    ).select(*TOTAL_COLUMNS)


def compute_lake_totals(lake: DataFrame) -> DataFrame:
    """Aggregate lake rows by author, by load day, by both, and by topic."""
    return _totals(lake.withColumn("date", load_day()))


def compute_message_totals(messages: DataFrame) -> DataFrame:
    """Compute the increments that parseable messages will add to :func:`compute_lake_totals` once loaded."""
    return _totals(
        decode_messages(messages, ["user_name", "score"]).withColumn(
            "date", utc_day("published_at")
        )
    )


def filter_totals_by_grain(totals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the totals at the grain defined by ``keys``."""
    return totals.filter(F.col("grain") == ",".join(keys))
