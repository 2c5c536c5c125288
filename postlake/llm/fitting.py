"""Shared training utilities: label joins, bounded sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.steps import select_doc_columns
from postlake.operators.relational import broadcast_if_small

# Keeps the intercept finite when all examples have the same label.
_INTERCEPT_L2_PENALTY = 0.01
_MAX_NEW_FEATURES_PER_STEP = 20


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``doc_id``, independent of row order and partitioning."""
    sample_hash = F.xxhash64("doc_id", F.lit("sample"))
    # Prefilter so that each task doesn't send its own ``max_rows`` rows to the global limit.
    candidates = df.filter(
        F.pmod(sample_hash, F.lit(max(df.count(), 1))) < 2 * max_rows
    )
    return candidates.orderBy(sample_hash).limit(max_rows)


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents labelled 0 or 1 in ``labels(doc_id, label)``.

    Documents are sampled if ``max_rows`` is set. Conflicting labels resolve to 1.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("label").cast("int").alias("label"),
    )
    valid_labels = (
        valid_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = select_doc_columns(docs)
    if max_rows is None:
        return texts.join(broadcast_if_small(valid_labels), "doc_id")
    return texts.join(
        F.broadcast(
            bounded_sample(valid_labels.join(texts, "doc_id", "left_semi"), max_rows)
        ),
        "doc_id",
    )


def collect_feature_matrix(
    sample: DataFrame, features: Column, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``max_rows`` labelled rows as a feature matrix and labels. ``features`` is a numeric struct."""
    examples = sample.select("doc_id", "label", features.alias("features"))
    table = (
        examples.select("doc_id", "label", "features.*")
        .distinct()
        .orderBy("doc_id")
        .limit(max_rows)
        .toArrow()
    )
    return (
        np.column_stack([column.to_numpy() for column in table.columns[2:]]),
        table["label"].to_numpy(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def probability(logit: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(logit / 2)


def _minimise_quadratic(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, lasso: np.ndarray
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by coordinate descent, given its Hessian and its gradient at ``start``."""
    weights, gradient = start.copy(), gradient.copy()
    for _ in range(50):
        prev_weights = weights.copy()
        for index, row in enumerate(hessian):
            rho = weights[index] * row[index] - gradient[index]
            new_weight = np.sign(rho) * max(abs(rho) - lasso[index], 0) / row[index]
            gradient += row * (new_weight - weights[index])
            weights[index] = new_weight
        if np.abs(weights - prev_weights).max() < 1e-5:
            break
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, lasso: float = 0.0, ridge: float = 1e-3
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the summed log loss plus L1 and L2 penalties.

    Each proximal Newton step updates an active set: features with nonzero weights and the largest KKT violators.
    """
    design = np.column_stack((np.ones(len(labels), np.float32), features))
    l1_penalties = np.array([0.0] + [lasso] * features.shape[1])
    l2_penalties = np.array([_INTERCEPT_L2_PENALTY] + [ridge] * features.shape[1])

    def loss(weights: np.ndarray) -> float:
        logits = design[:, weights != 0] @ weights[weights != 0]
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + l1_penalties @ np.abs(weights)
            + l2_penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs, prev_loss = sigmoid(
            design[:, weights != 0] @ weights[weights != 0]
        ), loss(weights)
        gradient = (probs - labels).astype(
            design.dtype
        ) @ design + l2_penalties * weights
        candidates = np.argsort(
            np.where(weights == 0, l1_penalties - np.abs(gradient), np.inf)
        )[:_MAX_NEW_FEATURES_PER_STEP]
        active = np.union1d(np.flatnonzero(weights), candidates)
        hessian = (design[:, active].T * (probs * (1 - probs))) @ design[
            :, active
        ] + np.diag(l2_penalties[active])
        step = np.zeros_like(weights)
        step[active] = (
            _minimise_quadratic(
                hessian, gradient[active], weights[active], l1_penalties[active]
            )
            - weights[active]
        )
        weights = next(
            (
                trial
                for halvings in range(20)
                if loss(trial := weights + step / 2**halvings) < prev_loss
            ),
            weights,
        )
        if prev_loss - loss(weights) <= 1e-5 * prev_loss:
            return float(weights[0]), weights[1:]
