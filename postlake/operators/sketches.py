"""Statistics from compact, mergeable summaries that are built per task and combined without the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.times import load_day
from postlake.operators.relational import with_required


def build_author_sketches(lake: DataFrame, precision: int = 13) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of authors per topic and load day.

    Each sketch has at most 2**precision one-byte registers: by default 8 KB, for a standard error of 1.2%.
    """
    rows = with_required(
        lake.filter(F.col("topic").isNotNull() & F.col("user_name").isNotNull()),
        "date",
        load_day(),
    )
    # The sketch skips empty strings, so add a prefix to count an empty name as an author.
    author = F.concat(F.lit("@"), "user_name")
    return rows.groupBy("topic", "date").agg(
        F.hll_sketch_agg(author, precision).alias("sketch")
    )


def estimate_author_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per topic for each day with a sketch and for the seven-day window ending on it."""
    exploded = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    reach = exploded.groupBy("topic", F.date_add("date", "age").alias("date")).agg(
        F.max(daily_estimate).alias("authors_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors_week"),
    )
    reach = reach.filter(F.col("authors_day").isNotNull())
    return reach.withColumn("authors_week", F.greatest("authors_day", "authors_week"))


def compute_score_quantiles(lake: DataFrame) -> DataFrame:
    """Compute each topic's median, 90th and 99th percentile score using the nearest-rank method.

    Percentiles come from a histogram of scores. Scores are vote counts, so cardinality is low even for large topics.
    """
    histogram = (
        lake.filter(F.col("score").isNotNull()).groupBy("topic", "score").count()
    )
    window = Window.partitionBy("topic")
    sums = {
        "reached": F.sum("count").over(window.orderBy("score")),
        "scored_rows": F.sum("count").over(window),
    }
    quantiles = (
        F.min(
            F.when(
                100 * F.col("reached") >= percent * F.col("scored_rows"), F.col("score")
            )
        ).alias(f"p{percent}")
        for percent in (50, 90, 99)
    )
    return histogram.withColumns(sums).groupBy("topic", "scored_rows").agg(*quantiles)
