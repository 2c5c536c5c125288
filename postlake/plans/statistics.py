"""Plans for aggregate statistics over lake rows and the jobs that store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.jobs.refresh import read_versioned, refresh_statistics, refresh_versioned
from postlake.jobs.route import run_pipeline
from postlake.operators import rollups, sketches
from postlake.plans.common import (
    HITS_CTE,
    LAKE_CTE,
    statistics_tables_sql,
    create_scratch_warehouse,
)
from postlake.scratch import allocate_output_dir
from postlake.sources.datasets import post_lake, get_table_path


def posts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per author, sorted by count in descending order."""
    return rollups.count_posts_per_user(post_lake(spark, data_dir))


POSTS_PER_USER_SQL = """
SELECT user_name, count(*) AS count FROM post_lake WHERE user_name IS NOT NULL
GROUP BY ALL ORDER BY count DESC, user_name
"""


def posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per load day."""
    return rollups.count_posts_per_day(post_lake(spark, data_dir))


POSTS_PER_DAY_SQL = f"WITH {LAKE_CTE} SELECT load_day::VARCHAR AS date, count(*) AS count FROM lake GROUP BY ALL"


def posts_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per load day and author."""
    return rollups.count_posts_per_user_day(post_lake(spark, data_dir))


POSTS_PER_USER_DAY_SQL = f"""
WITH {LAKE_CTE} SELECT load_day::VARCHAR AS date, user_name, count(*) AS count FROM lake GROUP BY ALL
"""


def posts_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per topic."""
    return rollups.count_posts_per_topic(post_lake(spark, data_dir))


POSTS_PER_TOPIC_SQL = "SELECT topic, count(*) AS count FROM post_lake GROUP BY ALL"


def avg_score_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score of each topic's rows."""
    return rollups.compute_avg_score_per_topic(post_lake(spark, data_dir))


AVG_SCORE_PER_TOPIC_SQL = (
    "SELECT topic, avg(score) AS avg_score FROM post_lake GROUP BY ALL"
)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by row count."""
    return rollups.top_users(post_lake(spark, data_dir))


TOP_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, user_name)::INT AS rank, *
FROM ({POSTS_PER_USER_SQL}) ORDER BY rank LIMIT 20
"""


def top_user_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active authors per load day and their share of that day's rows."""
    return rollups.get_top_users_per_day(post_lake(spark, data_dir))


TOP_USER_PER_DAY_SQL = f"""
WITH {LAKE_CTE}, counts AS (
    SELECT load_day AS date, user_name, count(*) AS count,
        count(*) / sum(count(*)) OVER (PARTITION BY load_day) AS share
    FROM lake WHERE load_day IS NOT NULL GROUP BY load_day, user_name
)
SELECT * FROM counts WHERE user_name IS NOT NULL QUALIFY rank() OVER (PARTITION BY date ORDER BY count DESC) = 1
"""


def largest_subreddit_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subreddit with the most subscribers per topic and load day."""
    return rollups.get_largest_subreddit_per_day(post_lake(spark, data_dir))


LARGEST_SUBREDDIT_SQL = f"""
WITH {LAKE_CTE}
SELECT load_day AS date, topic, subreddit, subreddit_subscriber_count AS subscribers
FROM lake WHERE load_day IS NOT NULL AND subreddit IS NOT NULL AND subreddit_subscriber_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY load_day, topic ORDER BY subreddit_subscriber_count DESC, subreddit) = 1
"""


def activity_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of row count, distinct authors and mean score by load day, topic and subreddit type."""
    return rollups.build_activity_cube(post_lake(spark, data_dir))


ACTIVITY_SUBTOTALS_SQL = f"""
WITH {LAKE_CTE}
SELECT grouping(load_day) = 0 AS by_date, grouping(topic) = 0 AS by_topic, grouping(subreddit_type) = 0 AS by_type,
    load_day AS date, topic, subreddit_type,
    count(*) AS count, count(DISTINCT user_name) AS authors, avg(score) AS avg_score
FROM lake GROUP BY CUBE (load_day, topic, subreddit_type) HAVING count(*) > 0
"""


def approx_author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store author sketches per topic and day, then estimate daily and weekly distinct authors from them alone."""
    sketches_path = allocate_output_dir(spark, "author-sketches")
    sketches.build_author_sketches(post_lake(spark, data_dir)).write.parquet(
        sketches_path
    )
    return sketches.estimate_author_reach(spark.read.parquet(sketches_path))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper score quantiles per topic, since heavy tails make the mean misleading."""
    return sketches.compute_score_quantiles(post_lake(spark, data_dir))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh once in a new namespace and read back its five tables."""
    return refresh_statistics(
        create_scratch_warehouse(spark),
        [get_table_path(data_dir, "post_lake")],
        run_id="first",
    ).read()


LAKE_STATISTICS_SQL = f"WITH {LAKE_CTE} {statistics_tables_sql('lake')}"


def daily_refresh_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh into five new versioned tables and read back that run's report by its tag."""
    warehouse = create_scratch_warehouse(spark)
    refresh_versioned(
        warehouse, [get_table_path(data_dir, "post_lake")], run_id="first"
    )
    return read_versioned(warehouse, "first")


def listings_to_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all saved responses end to end through new topics and a new lake, returning the new statistics tables."""
    responses_path = get_table_path(data_dir, "search_responses")
    return run_pipeline(
        responses_path,
        allocate_output_dir(spark, "route"),
        create_scratch_warehouse(spark),
        run_id="first",
    ).read()


LISTING_STATISTICS_SQL = f"""
WITH {HITS_CTE}, landed AS (
    SELECT fetched_at::DATE AS load_day, hit ->> 'author' AS user_name, topic, (hit ->> 'score')::FLOAT AS score
    FROM hits WHERE reason IS NULL
)
{statistics_tables_sql("landed")}
"""
