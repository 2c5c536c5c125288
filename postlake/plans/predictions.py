"""Plans that train models on the lake and run them on held-out posts or days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.models.holdout import is_held_out
from postlake.models.peak_score import (
    get_first_observations,
    predict_peaks,
    train_peak_model,
)
from postlake.models.themes import discover_themes
from postlake.models.topic_classifier import predict_topics, train_classifier
from postlake.models.volume_forecast import backtest_last_week
from postlake.schemas import POST_KEY
from postlake.scratch import materialize, allocate_output_dir
from postlake.sources.datasets import post_lake


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a text classifier, then predict the topic of each held-out post."""
    labeled_df = post_lake(spark, data_dir).filter(F.col("topic").isNotNull())
    model_path = allocate_output_dir(spark, "topic-model")
    train_classifier(labeled_df.filter(~is_held_out()), model_path)
    return predict_topics(labeled_df.filter(is_held_out()), model_path)


def peak_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a peak score model, then predict each held-out post's peak from its first observation."""
    posts_df = materialize(
        get_first_observations(post_lake(spark, data_dir)), "first-sightings"
    )
    model = train_peak_model(
        posts_df.filter(~is_held_out()), allocate_output_dir(spark, "peak-model")
    )
    predictions_df = predict_peaks(posts_df.filter(is_held_out()), model)
    return predictions_df.select(
        *POST_KEY, "first_score", "peak_score", "predicted_peak"
    )


def topic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast new posts per topic for the lake's last week from earlier weeks, alongside the actual counts."""
    return backtest_last_week(post_lake(spark, data_dir))


def post_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post a theme inferred from text alone and labeled with its top terms."""
    return discover_themes(post_lake(spark, data_dir))
