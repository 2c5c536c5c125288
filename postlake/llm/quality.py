"""An interpretable RuleFit quality classifier (Friedman and Popescu, "Predictive Learning via Rule Ensembles").

Shallow boosted trees are trained on document-level text statistics. Every path from a root is a candidate rule. Lasso
logistic regression selects a sparse subset of the rules, which is compiled into a single Spark column expression.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import mix64, to_struct_array, reduce_lists, find_run_offsets
from postlake.llm.fitting import (
    fit_logistic,
    get_labelled_texts,
    probability,
    collect_feature_matrix,
    sigmoid,
)
from postlake.llm.tasks import make_text_udf
from postlake.llm.words import NON_SPACE, Words

STATISTICS = (
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "words_per_line",
    "short_word_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "exclamations_per_word",
    "repeated_word_share",
    "repeated_trigram_share",
    "commonest_word_share",
    "doubled_word_share",
)

# Byte classes counted by the statistics. Each byte is assigned to the first matching class.
_BYTE_CLASSES = {
    "small": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".,;:?",
    "exclamation": "!",
    "symbol": string.punctuation,
    "newline": "\n",
    "other": "".join(map(chr, range(256))),
}
_BYTE_CLASS_LOOKUP = bytes(
    [chr(byte) in chars for chars in _BYTE_CLASSES.values()].index(True)
    for byte in range(256)
)

# Long texts naturally repeat words, so word repeats are counted within passages of this many words.
_PASSAGE_WORDS = 200

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2


def _count_repeats(hashes: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate hashes and the number of repeats of its most frequent hash."""
    keys = np.sort((words.owners() << 40) | (hashes >> 24).view(np.int64))
    run_offsets = find_run_offsets(keys)
    text_offsets = np.searchsorted(run_offsets, words.bounds)
    return words.counts - np.diff(text_offsets), reduce_lists(
        np.maximum, np.diff(run_offsets) - 1, text_offsets
    )


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts, NON_SPACE)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    text_lengths = np.diff(words.text_bounds)
    bin_ids = np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), text_lengths)
    bin_ids += np.frombuffer(words.data.translate(_BYTE_CLASS_LOOKUP), np.uint8)
    histogram = np.bincount(bin_ids, minlength=len(texts) * len(_BYTE_CLASSES)).reshape(
        -1, len(_BYTE_CLASSES)
    )
    byte_counts = dict(zip(_BYTE_CLASSES, histogram.T))

    prev_hashes = words.neighbours(hashes, -1, 0)
    _, max_repeats = _count_repeats(hashes, words)
    repeated_words, _ = _count_repeats(
        hashes + mix64((words.positions() // _PASSAGE_WORDS).view(np.uint64)), words
    )
    repeated_trigrams, _ = _count_repeats(
        hashes + mix64(prev_hashes + mix64(words.neighbours(prev_hashes, -1, 0))), words
    )
    per_word = 1 / np.maximum(words.counts, 1)
    per_byte = 1 / np.maximum(text_lengths, 1)
    return to_struct_array(
        words=words.counts.astype(float),
        mean_word_bytes=words.sum_per_text(word_lengths) * per_word,
        longest_word_bytes=reduce_lists(np.maximum, word_lengths, words.bounds).astype(
            float
        ),
        words_per_line=words.counts / (byte_counts["newline"] + 1),
        short_word_share=words.sum_per_text(word_lengths <= 3) * per_word,
        capital_share=byte_counts["capital"]
        / np.maximum(byte_counts["capital"] + byte_counts["small"], 1),
        digit_share=byte_counts["digit"] * per_byte,
        symbol_share=byte_counts["symbol"] * per_byte,
        stops_per_word=byte_counts["stop"] * per_word,
        exclamations_per_word=byte_counts["exclamation"] * per_word,
        repeated_word_share=repeated_words * per_word,
        repeated_trigram_share=repeated_trigrams * per_word,
        commonest_word_share=max_repeats * per_word,
        doubled_word_share=words.sum_per_text(hashes == prev_hashes) * per_word,
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` computed over the full text. All fields are 0 for null or empty text."""
    return make_text_udf(
        _compute_text_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(
    rule: Rule, statistics: Column | Mapping[str, np.ndarray]
) -> Column | np.ndarray:
    """Test whether all conditions hold. Returns an expression for a struct column, or a boolean mask for arrays."""
    predicates = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def compile(self, statistics: Column) -> Column:
        """Build a native Spark expression for the probability of good quality from a struct of statistics."""
        terms = (
            F.when(evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return probability(sum(terms, F.lit(self.intercept)))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is of good quality. Null text is scored as empty."""
        return self.compile(text_statistics(text))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join((f"{self.intercept:+.2f}", *rules))


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain (reduction in squared error) and threshold of the best split on one feature."""
    order = np.argsort(values, kind="stable")
    values, left_counts = values[order], find_run_offsets(values[order])[1:-1]
    left_counts = left_counts[
        (left_counts >= _MIN_LEAF_ROWS) & (left_counts <= len(values) - _MIN_LEAF_ROWS)
    ]
    if not len(left_counts):
        return 0.0, 0.0
    left_sums = np.cumsum(residuals[order] - residuals.mean())[left_counts - 1]
    gains = left_sums**2 * len(values) / (left_counts * (len(values) - left_counts))
    split_index = left_counts[gains.argmax()]
    return float(gains.max()), float(values[split_index - 1] + values[split_index]) / 2


def _grow_tree(
    statistics: Mapping[str, np.ndarray],
    residuals: np.ndarray,
    rows: np.ndarray,
    depth: int,
    path: Rule = (),
) -> Iterator[Rule]:
    """Grow a regression tree on the given rows and yield its root-to-leaf paths."""
    splits = [
        (*_find_best_split(values[rows], residuals[rows]), name)
        for name, values in statistics.items()
        if depth
    ]
    gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
    if gain > 1e-6:
        for condition in (
            Condition(name, False, threshold),
            Condition(name, True, threshold),
        ):
            child_rows = rows[evaluate_rule((condition,), statistics)[rows]]
            yield from _grow_tree(
                statistics, residuals, child_rows, depth - 1, (*path, condition)
            )
    elif path:
        yield path


def _generate_candidate_rules(
    statistics: Mapping[str, np.ndarray], labels: np.ndarray, trees: int, depth: int
) -> list[Rule]:
    """Return the paths to all nodes of boosted trees, each trained on half of the rows and half of the features.

    Rules that split the examples identically are deduplicated, keeping the shortest.
    """
    rng = np.random.default_rng(0)
    logits = np.zeros(len(labels))
    rules = []
    for _ in range(trees):
        probs = sigmoid(logits)
        residuals = labels - probs
        variances = probs * (1 - probs)
        sampled_features = {
            name: statistics[name] for name in rng.permutation(STATISTICS)[::2].tolist()
        }
        for path in _grow_tree(
            sampled_features, residuals, rng.permutation(len(labels))[::2], depth
        ):
            mask = evaluate_rule(path, statistics)
            logits[mask] += (
                _LEARNING_RATE * residuals[mask].sum() / (variances[mask].sum() + 1)
            )
            rules += [path[:length] for length in range(1, len(path) + 1)]
    rules_by_split = {}
    for rule in sorted(rules, key=len):
        mask = evaluate_rule(rule, statistics)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(rules_by_split.values())


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    lasso: float = 1.0,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_rows`` documents labelled good (1) or bad (0) in ``labels(doc_id, label)``.

    At most ``max_rows`` feature rows are collected to the driver. Features come from the text only; other columns are
    ignored. Rows without an id or label are skipped, and duplicate rows count once. If there is only one class, every
    text gets that class; with no examples, every text scores 0.5.
    """
    sample = get_labelled_texts(docs, labels, max_rows)
    feature_matrix, targets = collect_feature_matrix(
        sample, text_statistics(F.col("text")), max_rows
    )
    statistics = dict(zip(STATISTICS, np.ascontiguousarray(feature_matrix.T)))
    rules = _generate_candidate_rules(statistics, targets, trees, depth)
    rule_matches = np.array(
        [evaluate_rule(rule, statistics) for rule in rules], bool
    ).reshape(len(rules), len(targets))
    intercept, weights = fit_logistic(rule_matches.T, targets, lasso=lasso)
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )
