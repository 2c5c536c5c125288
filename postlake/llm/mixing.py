"""Sample a corpus to match target token shares on several margins at once, such as source and language.

Spark aggregates token counts into cells, one per combination of margin values. Iterative proportional fitting (raking)
then finds one factor for each value of each margin. A document's sampling *rate*, its expected number of copies, is the
product of its factors. The rate cap is applied during fitting, so other cells compensate for those that hit the cap.

Every value gets a target and a factor, regardless of its size or the margin's cardinality. Small cell tables are fitted
on the driver and larger ones in Spark, using the same algorithm. The factors are joined to the documents, so text is
shuffled only when a margin has too many values to broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.arrays import to_struct_array
from postlake.llm.steps import CheckpointStore, unique_column_name
from postlake.llm.tasks import make_text_udf
from postlake.llm.words import ALPHANUMERIC, Words
from postlake.operators.relational import broadcast_if_small, null_safe_join, union_all
from postlake.scratch import IterationCheckpointer, materialize

logger = logging.getLogger(__name__)

_MIN_TOPIC_WORD_LENGTH = 6
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-4
# A tolerance relative to the total would hide errors on tiny targets, so each must also meet this relative tolerance.
_GROUP_TOLERANCE = 0.01
# Keeps the factor finite when a target is unreachable.
_MAX_FACTOR = 1e9
# If no budget is given, try these fractions of the upper bound set by the margins until the targets are met.
_BUDGET_FRACTIONS = [0.95**step for step in range(45)]


def tokens_and_topic(text: Column, n_topics: int = 8) -> Column:
    """Return a struct of ``n_tokens`` (the word count) and a ``topic`` id, for corpora that provide neither.

    The topic is a rough lexical heuristic that needs no training: longer words are hashed into ``n_topics`` buckets,
    and each text is assigned its most frequent bucket. A text without such words gets topic 0.
    """

    def profile_texts(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        buckets = (((words.hashes() >> 32) * n_topics) >> 32).view(np.int64)
        bin_ids = (words.owners() * n_topics + buckets)[
            words.ends - words.starts >= _MIN_TOPIC_WORD_LENGTH
        ]
        topic_ids = (
            np.bincount(bin_ids, minlength=len(texts) * n_topics)
            .reshape(-1, n_topics)
            .argmax(axis=1)
        )
        return to_struct_array(n_tokens=words.counts, topic=topic_ids.astype(np.int32))

    return make_text_udf(profile_texts, "n_tokens long, topic int")(text)


@dataclass(frozen=True, eq=False)
class Margin:
    """A document attribute and the target token shares for its values.

    ``shares`` is keyed by value, cast to string; any remainder up to 1 goes to all other values combined. Without
    ``shares``, each value's current share is raised to the power ``flattening``, where 1 preserves the distribution and
    0 makes it uniform. Null is then treated as a regular value.
    """

    value: Column
    shares: Mapping[str, float] | None = None
    flattening: float = 0.7

    def __post_init__(self):
        if self.shares and (
            min(self.shares.values()) < 0 or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares can't be negative or add up to more than 1")

    def group(self) -> Column:
        """Return a document's grouping key: its value as a string, or null if ``shares`` omits that value."""
        value = self.value.cast("string")
        return (
            value
            if self.shares is None
            else F.when(value.isin(list(self.shares)), value)
        )

    def weight(self, group: Column, available_tokens: Column) -> Column:
        """Return a group's unnormalised target share. Groups without tokens get weight 0."""
        if self.shares is None:
            raw_weight = available_tokens**self.flattening
        else:
            keys = F.lit(list(self.shares)).cast("array<string>")
            share_map = F.map_from_arrays(
                keys, F.lit([float(share) for share in self.shares.values()])
            )
            raw_weight = F.coalesce(
                share_map[group], F.lit(round(1.0 - sum(self.shares.values()), 9))
            )
        return F.when(
            available_tokens > 0, F.greatest(raw_weight, F.lit(0.0))
        ).otherwise(0.0)


def sample_copy_count(rate: Column, seed: int = 0) -> Column:
    """Stochastically round a rate using a hash of id and text, so task retries are deterministic."""
    uniform = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text", F.lit(seed)), 11
    ) / float(2**53)
    return F.greatest(F.ceil(rate - uniform), F.lit(0)).cast("int")


@dataclass(frozen=True, eq=False)
class Mixture:
    """A fitted mixture: per-margin tables of ``factors``, expected ``tokens``, and the largest share error, ``gap``."""

    factors: Sequence[tuple[Margin, DataFrame]]
    max_rate: float
    tokens: float
    gap: float

    def with_rates(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add each document's sampling rate as a column. Groups not seen during fitting default to a factor of 1."""
        group_cols, key_cols, factor_cols = (
            [
                unique_column_name(docs, column)
                for column in _margin_column_names(prefix, len(self.factors))
            ]
            for prefix in ("group", "key", "factor")
        )
        joined = docs.select(
            "*",
            *(
                margin.group().alias(group_col)
                for (margin, _), group_col in zip(self.factors, group_cols)
            ),
        )
        for (_, factor_df), group_col, key_col, factor_col in zip(
            self.factors, group_cols, key_cols, factor_cols
        ):
            joined = joined.join(
                factor_df.toDF(key_col, factor_col),
                F.col(group_col).eqNullSafe(F.col(key_col)),
                "left",
            )
        rate = _sampling_rate(
            [F.coalesce(factor_col, F.lit(1.0)) for factor_col in factor_cols],
            self.max_rate,
        )
        return joined.withColumn(output_col, rate).drop(
            *group_cols, *key_cols, *factor_cols
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return one row per sampled copy, with columns unchanged. Identical rows get the same number of copies."""
        rate_col = unique_column_name(docs, "rate")
        copy_col = unique_column_name(docs, "copy")
        copies = F.explode(
            F.array_repeat(F.lit(0), sample_copy_count(F.col(rate_col), seed))
        )
        return (
            self.with_rates(docs, rate_col)
            .withColumn(copy_col, copies)
            .drop(rate_col, copy_col)
        )


def _margin_column_names(prefix: str, n_margins: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(n_margins)]


def _sampling_rate(factors: Sequence[Column], max_rate: float) -> Column:
    return F.least(prod(factors, start=F.lit(1.0)), F.lit(float(max_rate)))


class RakingResult(NamedTuple):
    """Factors per margin, expected sampled tokens per cell, and the largest error as a fraction of the total."""

    factors: list[np.ndarray]
    taken: np.ndarray
    gap: float


def _all_targets_met(
    groups: Sequence[np.ndarray],
    sampled_tokens: np.ndarray,
    targets: Sequence[np.ndarray],
) -> bool:
    actual = np.concatenate(
        [
            np.bincount(group, sampled_tokens, len(target))
            for group, target in zip(groups, targets)
        ]
    )
    desired = np.concatenate(targets)
    return bool(
        (
            np.abs(actual - desired)
            <= np.minimum(_TOLERANCE * targets[0].sum(), _GROUP_TOLERANCE * desired)
        ).all()
    )


def rake(
    groups: Sequence[np.ndarray],
    tokens: np.ndarray,
    targets: Sequence[np.ndarray],
    max_rate: float,
) -> RakingResult:
    """Rake cell token counts to per-group targets. ``groups`` holds each cell's group index for each margin."""
    factors = [np.ones(len(target)) for target in targets]

    def compute_sampled_tokens() -> np.ndarray:
        return tokens * np.minimum(
            prod(factor[group] for factor, group in zip(factors, groups)), max_rate
        )

    for _ in range(_MAX_ITERATIONS):
        for factor, group, target in zip(factors, groups, targets):
            actual = np.bincount(group, compute_sampled_tokens(), len(target))
            correction = np.divide(
                target, actual, out=np.ones_like(factor), where=actual > 0
            )
            factor[:] = np.minimum(factor * correction, _MAX_FACTOR)
        if _all_targets_met(groups, compute_sampled_tokens(), targets):
            break
    errors = [
        np.bincount(group, compute_sampled_tokens(), len(target)) - target
        for group, target in zip(groups, targets)
    ]
    return RakingResult(
        factors,
        compute_sampled_tokens(),
        float(np.abs(np.concatenate(errors)).max() / targets[0].sum()),
    )


class _FitResult(NamedTuple):
    """The fit for one budget. Factor tables are built lazily, only for the selected fit."""

    factors: Callable[[], list[DataFrame]]
    tokens: float
    gap: float
    met: bool


def _fit_locally(
    spark: SparkSession, cells: pa.Table, n_margins: int, budget: float, max_rate: float
) -> _FitResult:
    """Rake collected cells on the driver. ``cells`` has ``tokens`` plus a group and a target share per margin."""
    encoded = [
        cells[name].combine_chunks().dictionary_encode("encode")
        for name in _margin_column_names("group", n_margins)
    ]
    groups = [array.indices.to_numpy() for array in encoded]
    targets = [np.zeros(len(array.dictionary)) for array in encoded]
    for group, target, share_col in zip(
        groups, targets, _margin_column_names("share", n_margins)
    ):
        target[group] = budget * cells[share_col].to_numpy()
    factors, sampled_tokens, gap = rake(
        groups, cells["tokens"].to_numpy(), targets, max_rate
    )
    tables = [
        pa.table({"group": array.dictionary, "factor": factor})
        for array, factor in zip(encoded, factors)
    ]
    converged = _all_targets_met(groups, sampled_tokens, targets)
    return _FitResult(
        lambda: [spark.createDataFrame(table) for table in tables],
        float(sampled_tokens.sum()),
        gap,
        converged,
    )


def _fit_in_spark(
    cells: DataFrame,
    checkpointer: IterationCheckpointer,
    n_margins: int,
    budget: float,
    max_rate: float,
) -> _FitResult:
    """Run the :func:`rake` algorithm in Spark, with one aggregation and one join per margin update.

    The returned factors are only valid until ``checkpointer`` advances again.
    """
    group_cols, share_cols, factor_cols = (
        _margin_column_names(prefix, n_margins)
        for prefix in ("group", "share", "factor")
    )
    actual = F.sum(
        F.col("tokens")
        * _sampling_rate([F.col(factor_col) for factor_col in factor_cols], max_rate)
    ).alias("reached")
    abs_error = F.abs(F.col("reached") - F.col("target"))
    within_tolerance = abs_error <= F.least(
        F.lit(_TOLERANCE * budget), _GROUP_TOLERANCE * F.col("target")
    )
    cells = cells.withColumns(dict.fromkeys(factor_cols, F.lit(1.0)))
    for _ in range(_MAX_ITERATIONS):
        for group_col, share_col, factor_col in zip(
            group_cols, share_cols, factor_cols
        ):
            correction = F.coalesce(
                F.try_divide(budget * F.col(share_col), "reached"), F.lit(1.0)
            )
            updated_factor = F.least(F.col(factor_col) * correction, F.lit(_MAX_FACTOR))
            cells_with_totals = null_safe_join(
                cells, cells.groupBy(group_col).agg(actual), [group_col]
            )
            cells = checkpointer.advance(
                cells_with_totals.withColumn(factor_col, updated_factor).drop("reached")
            )
        group_totals = union_all(
            cells.groupBy(group_col)
            .agg(actual, (budget * F.max(share_col)).alias("target"))
            .drop(group_col)
            for group_col, share_col in zip(group_cols, share_cols)
        )
        tokens, gap, converged = group_totals.agg(
            F.sum("reached") / n_margins,
            F.max(abs_error) / budget,
            F.bool_and(within_tolerance),
        ).first()
        if converged:
            break
    return _FitResult(
        lambda: [
            cells.select(*pair).distinct() for pair in zip(group_cols, factor_cols)
        ],
        tokens,
        gap,
        converged,
    )


def _fit_largest_feasible_budget(
    fit: Callable[[float, float], _FitResult], max_budget: float, max_rate: float
) -> _FitResult:
    """Return the fit for the largest budget that meets the targets, falling back to ``max_budget`` if none does."""
    # Targets that conflict even without a rate cap are infeasible at every budget.
    if fit(max_budget, inf).met:
        for fraction in _BUDGET_FRACTIONS:
            if (result := fit(max_budget * fraction, max_rate)).met:
                return result
    return fit(max_budget, max_rate)


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    token_budget: float | None = None,
    max_rate: float = 1.0,
    local_cells: int = 2**19,
) -> Mixture:
    """Fit sampling rates so that a sample of ``token_budget`` tokens meets all target shares in expectation.

    Rates are capped at ``max_rate``. Without a budget, the sample is as large as the targets allow, to within 5%, so it
    is limited by the most upweighted value. If the targets can't all be met, the last margin takes precedence, and the
    gap is logged and returned. Up to ``local_cells`` value combinations are collected and fitted on the driver; above
    that, fitting runs in Spark with the same result.

    Null or negative token counts are treated as 0, and those documents are still sampled at their cell's rate. Rows are
    not deduplicated. A corpus with no tokens is kept in full, and one with no tokens in any of a margin's target groups
    produces an empty sample.
    """
    group_cols = _margin_column_names("group", len(margins))
    share_cols = _margin_column_names("share", len(margins))
    doc_tokens = docs.select(
        *(margin.group() for margin in margins), tokens.cast("double")
    ).toDF(*group_cols, "tokens")
    token_sum = F.sum(F.greatest("tokens", F.lit(0.0))).alias("tokens")
    with CheckpointStore() as checkpoints:
        cells = checkpoints.store(
            doc_tokens.groupBy(*group_cols).agg(token_sum), "token-cells"
        )
        total_tokens, n_cells = cells.agg(token_sum, F.count("*")).first()
        if not total_tokens:
            return Mixture([], 1.0, 0.0, 0.0)
        cell_targets, max_budget = cells, inf
        for margin, group_col, share_col in zip(margins, group_cols, share_cols):
            group_weights = (
                cells.groupBy(group_col)
                .agg(token_sum)
                .withColumn(share_col, margin.weight(F.col(group_col), F.col("tokens")))
            )
            total_weight, min_tokens_per_weight = group_weights.agg(
                F.sum(share_col), F.min(F.try_divide("tokens", share_col))
            ).first()
            if token_budget == 0 or not total_weight:
                return Mixture([], 0.0, 0.0, 0.0)
            cell_targets = null_safe_join(
                cell_targets,
                group_weights.select(
                    group_col, (F.col(share_col) / total_weight).alias(share_col)
                ),
                [group_col],
            )
            max_budget = min(
                max_budget, max_rate * min_tokens_per_weight * total_weight
            )

        if n_cells <= local_cells:
            table = cell_targets.toArrow().sort_by(
                [(group_col, "ascending") for group_col in group_cols]
            )
            fit = partial(_fit_locally, docs.sparkSession, table, len(margins))
        else:
            fit = partial(
                _fit_in_spark,
                checkpoints.store(cell_targets, "cell-targets"),
                IterationCheckpointer("raked-cells"),
                len(margins),
            )
        result = (
            fit(token_budget, max_rate)
            if token_budget
            else _fit_largest_feasible_budget(fit, max_budget, max_rate)
        )
        factors = [
            broadcast_if_small(materialize(factor_df, "mixing-factors"))
            for factor_df in result.factors()
        ]
    if not result.met:
        logger.warning(
            "the target shares can't all be met; the greatest gap is %.4g", result.gap
        )
    return Mixture(list(zip(margins, factors)), max_rate, result.tokens, result.gap)
