"""Predict a post's peak observed score from its first observation.

Scores are heavy-tailed, so the model is a ridge regression on the ln(1 + score) scale. It trains in one pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.times import HOUR_SECONDS, creation_seconds, load_time
from postlake.operators.posts import group_by_post
from postlake.operators.relational import with_required
from postlake.schemas import POST_KEY

# Approximately the log of the maximum float32 value, which no score exceeds.
_MAX_LOG_SCORE = 88.0


def _log_scale(value: Column) -> Column:
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def get_first_observations(lake: DataFrame) -> DataFrame:
    """Return each post's earliest scored observation, breaking ties by lowest score, and its ``peak_score``."""
    observation = F.struct(
        "first_at",
        F.col("score").alias("first_score"),
        "vote_ratio",
        F.col("subreddit_subscriber_count").alias("subscribers"),
    )
    valid_rows = with_required(
        lake.filter(F.col("score").isNotNull()), "first_at", load_time()
    )
    posts = group_by_post(valid_rows).agg(
        F.min(observation).alias("first"), F.max("score").alias("peak_score")
    )
    return posts.select(*POST_KEY, "first.*", "peak_score")


def _build_features() -> dict[str, Column]:
    """Build the feature columns. Missing values are imputed as zero and flagged by an indicator column."""
    age_hours = (F.unix_seconds("first_at") - creation_seconds()) / HOUR_SECONDS
    ratio = F.when(F.col("vote_ratio").between(0, 1), F.col("vote_ratio"))
    log_score = _log_scale(F.col("first_score"))
    log_age = _log_scale(age_hours)
    return {
        "log_score": log_score,
        "root_log_score": F.sqrt(log_score),
        "log_age": log_age,
        "score_by_age": log_score * log_age,
        "age_unknown": age_hours.isNull(),
        "log_subscribers": _log_scale(F.col("subscribers")),
        "subscribers_unknown": F.col("subscribers").isNull(),
        "ratio": F.coalesce(ratio, F.lit(0.0)),
        "ratio_unknown": ratio.isNull(),
    }


def train_peak_model(posts: DataFrame, path: str) -> PipelineModel:
    """Fit on :func:`get_first_observations` output and save the model to a new directory for ``PipelineModel.load``."""
    features = _build_features()
    examples = posts.withColumns(
        {**features, "climb": _log_scale(F.col("peak_score")) - features["log_score"]}
    )
    # A single zero-growth example acts as a prior: with no training data, the model predicts the first score.
    prior = posts.sparkSession.range(0, 1, 1, 1).select(
        *(F.lit(0.0) for _ in range(len(features) + 1))
    )
    examples = examples.select(
        *(F.col(name).cast("double") for name in (*features, "climb"))
    ).union(prior)
    regression = LinearRegression(
        labelCol="climb",
        predictionCol="predicted_climb",
        solver="normal",
        regParam=1e-3,
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            regression,
        ]
    ).fit(examples)
    model.save(path)
    return model


def predict_peaks(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a finite ``predicted_peak``, never below zero or the first score, to :func:`get_first_observations` rows."""
    log_peak = F.col("log_score") + F.greatest("predicted_climb", F.lit(0.0))
    peak = F.greatest(F.expm1(F.least(log_peak, F.lit(_MAX_LOG_SCORE))), "first_score")
    return model.transform(posts.withColumns(_build_features())).select(
        *posts.columns, peak.alias("predicted_peak")
    )
