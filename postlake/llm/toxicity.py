"""Toxicity scoring with the likelihood ratio of two Kneser-Ney bigram models, fitted on toxic and ordinary documents.

For a class c, with discount D, counts n and distinct-neighbour counts N::

    P_c(w | v) = (max(n_c(v w) - D, 0) + D N_c(v .) P_c(w)) / n_c(v)
    P_c(w)     = (max(N_c(. w) - D, 0) + D words_c P(w)) / N_c(. .)
    P(w)       = (max(N(. w) - D, 0) + D words / (words + 1)) / N(. .)

The last level pools both classes, so a word seen in only one class still has a nonzero probability in the other. Most
unigrams and bigrams are equally common in both classes or too rare to be informative, and their sampling noise would
outweigh a few insults in a long text. Both models therefore use the pooled counts for them, so they cancel out. Only
*significant* n-grams keep a class-specific probability, so scoring a corpus only requires a lookup table of those.

An insult may have dozens of inflections and compounds, each too rare to be significant. Words that aren't significant
on their own are therefore pooled by *stem*. A stem's probability in a class is the sum over those words, and both
classes share the distribution within a stem. Scoring backs off from bigram to unigram to stem, even for unseen forms.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postlake.llm.arrays import (
    KeyIndex,
    to_struct_array,
    reduce_lists,
    find_run_offsets,
)
from postlake.llm.fitting import (
    fit_logistic,
    get_labelled_texts,
    probability,
    collect_feature_matrix,
)
from postlake.llm.steps import CheckpointStore, select_doc_columns
from postlake.llm.tallies import DocumentShards
from postlake.llm.tasks import map_chunks, broadcast_model
from postlake.llm.words import ALPHANUMERIC, Words
from postlake.operators.relational import broadcast_if_small, create_local_df
from postlake.scratch import materialize

_CLASSES = ("toxic", "ordinary")
# A word is encoded as a 31-bit hash >= 2. An n-gram key (the "expression" column) has 64 bits: the word in the upper
# half, and in the lower half the previous word, 1 at the start of a text, or 0 for a unigram. A stem is encoded like
# a word with the sign bit set, and is counted per word form, with that word in the lower half.
_START_TOKEN = 1
_STEM_BYTES = 6
_COUNTING_CHUNK_BYTES = 8 * 2**20
_BIGRAM_COUNT_SCHEMA = "expression long, toxic long, ordinary long"
_OCCURRENCE_SCHEMA = "expression long, label int, setting long"
_RATIO_TYPE = "struct<per_word: double, corroboration: double>"


class NGrams:
    """Per-word keys for a batch of texts: unigrams (``singles``), bigrams (``pairs``) and ``stems`` (0 if none)."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, ALPHANUMERIC)
        self.symbols = np.maximum(
            (self.words.hashes() >> 33).view(np.int64), _START_TOKEN + 1
        )
        self.previous = self.words.neighbours(self.symbols, -1, _START_TOKEN)
        self.singles = self.symbols << 32
        self.pairs = self.singles | self.previous
        stems = (self.words.hashes(first_bytes=_STEM_BYTES) >> 32 | 2**31) << 32
        self.stems = np.where(
            self.words.ends - self.words.starts > _STEM_BYTES, stems.view(np.int64), 0
        )


def _distinct_ngrams(shard: pa.Table) -> pa.Table:
    ngrams = NGrams(shard["text"])
    distinct_keys = np.unique(
        np.concatenate((ngrams.stems, ngrams.singles, ngrams.pairs))
    )
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(distinct_keys)),
            "expression": distinct_keys,
        }
    )


class NGramLookupTable:
    """A lookup table of materialized ``rows`` keyed by ``expression``, which ``build`` converts for use in tasks.

    The rows are counted, and broadcast if the table is small. Otherwise each document shard fetches the rows it needs
    through a join, in which even the most frequent n-gram appears only once per shard.
    """

    def __init__(
        self,
        rows: DataFrame,
        build: Callable[[pa.Table], object],
        broadcast_entries: int,
    ):
        self.rows, self._build = rows, build
        self._shared = (
            broadcast_model(rows.sparkSession, build(rows.toArrow()))
            if rows.count() <= broadcast_entries
            else None
        )

    def apply(
        self,
        docs: DataFrame,
        batch_fn: Callable[..., pa.RecordBatch],
        schema: str,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Call ``batch_fn(batch, lookup)`` on each batch of documents and return the resulting rows."""
        broadcast_lookup = self._shared
        build = self._build
        if broadcast_lookup is not None:
            return map_chunks(
                select_doc_columns(docs, *carried),
                lambda batch: batch_fn(batch, broadcast_lookup.value),
                schema,
            )

        def process_shard(shard: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            lookup = build(lookup_rows)
            return pa.Table.from_batches(
                [
                    batch_fn(batch, lookup)
                    for batch in shard.drop_columns("shard").to_batches()
                ]
            )

        shards = DocumentShards(docs, carried=carried)
        shard_lookups = shards.apply(
            _distinct_ngrams, "shard int, expression long"
        ).join(self.rows, "expression")
        return shards.apply(process_shard, schema, shard_lookups)


def _count_by_class(
    keys: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys with their toxic and ordinary counts. Keys must be non-negative."""
    tagged = np.sort((keys.view(np.uint64) << 1) | is_toxic)
    keys = (tagged >> 1).view(np.int64)
    run_offsets = find_run_offsets(keys)
    toxic_counts = reduce_lists(np.add, (tagged & 1).view(np.int64), run_offsets)
    return keys[run_offsets[:-1]], toxic_counts, np.diff(run_offsets) - toxic_counts


def _count_bigrams(examples: pa.RecordBatch) -> pa.RecordBatch:
    ngrams = NGrams(examples["text"])
    is_toxic = np.repeat(examples["label"].to_numpy() == 1, ngrams.words.counts)
    has_stem = ngrams.stems < 0
    inverted_forms, *form_counts = _count_by_class(
        ~(ngrams.stems | ngrams.symbols)[has_stem], is_toxic[has_stem]
    )
    columns = zip(
        _count_by_class(ngrams.pairs, is_toxic), (~inverted_forms, *form_counts)
    )
    return pa.record_batch(
        list(map(np.concatenate, columns)), ["expression", *_CLASSES]
    )


def _find_first_occurrences(
    examples: pa.RecordBatch, candidate_index: KeyIndex
) -> pa.RecordBatch:
    """Return each candidate n-gram's first occurrence per text, with its left and right context as ``setting``.

    A stem is emitted once for each of its word forms that isn't a candidate itself.
    """
    ngrams = NGrams(examples["text"])
    text_indices = ngrams.words.owners()
    next_words = ngrams.words.neighbours(ngrams.symbols, 1, _START_TOKEN)
    pooled_stems, parts = ngrams.stems.copy(), []
    pooled_stems[candidate_index.find(ngrams.singles)[0]] = 0
    before_bigram = ngrams.words.neighbours(ngrams.previous, -1, 0)
    for keys, left_context in (
        (pooled_stems, ngrams.previous),
        (ngrams.singles, ngrams.previous),
        (ngrams.pairs, before_bigram),
    ):
        positions, key_indices = candidate_index.find(keys)
        dedup_keys = key_indices if keys is ngrams.pairs else ngrams.symbols[positions]
        positions = positions[
            np.unique((text_indices[positions] << 32) | dedup_keys, return_index=True)[
                1
            ]
        ]
        context = (left_context[positions] << 32) | next_words[positions]
        parts.append(
            to_struct_array(
                expression=keys[positions],
                label=examples["label"].take(text_indices[positions]),
                setting=context,
            )
        )
    return pa.RecordBatch.from_struct_array(pa.concat_arrays(parts))


class LogRatios:
    """``log P_toxic - log P_ordinary`` per significant n-gram. Bigrams override unigrams, which override stems."""

    def __init__(self, rows: pa.Table):
        keys = rows["expression"].to_numpy()
        self.index = KeyIndex(keys)
        self.ratios = rows["ratio"].to_numpy()[np.argsort(keys)]

    def compare(self, texts: pa.Array) -> pa.Array:
        ngrams = NGrams(texts)
        word_ratios = np.zeros(len(ngrams.words))
        for keys in (ngrams.stems, ngrams.singles, ngrams.pairs):
            positions, key_indices = self.index.find(keys)
            word_ratios[positions] = self.ratios[key_indices]
        total = ngrams.words.sum_per_text(word_ratios)
        max_ratio = np.maximum(
            reduce_lists(np.maximum, word_ratios, ngrams.words.bounds), 0
        )
        return to_struct_array(
            per_word=total / np.maximum(ngrams.words.counts, 1),
            corroboration=total - max_ratio,
        )


class _NGramCounts:
    """Checkpointed counts over all labelled texts: per bigram, per word, per stem and word form, and in total."""

    def __init__(self, examples: DataFrame, checkpoints: CheckpointStore):
        partial_counts = map_chunks(
            examples, _count_bigrams, _BIGRAM_COUNT_SCHEMA, _COUNTING_CHUNK_BYTES
        )
        sums = [F.sum(name).alias(name) for name in _CLASSES]
        counts = checkpoints.store(
            partial_counts.groupBy("expression").agg(*sums), "word-pairs"
        )
        self.pairs = counts.filter(F.col("expression") > 0)
        self.forms = counts.filter(F.col("expression") < 0).select(
            _last_word().alias("expression"),
            F.shiftleft(_previous_word(), 32).alias("word"),
            *_CLASSES,
        )
        continuation_counts = [
            F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES
        ]
        word_counts = self.pairs.groupBy(_last_word().alias("expression")).agg(
            *sums, *continuation_counts, F.count("*").alias("kinds")
        )
        self.words = checkpoints.store(word_counts, "words")
        self.totals: Row = self.words.agg(
            *(F.sum(name).alias(name) for name in self.words.columns[1:]),
            *(F.count_if(F.col(name) > 0).alias(f"{name}_words") for name in _CLASSES),
            F.count("*").alias("words"),
        ).first()

    def word_probabilities(self, discount: float) -> DataFrame:
        """Return ``P_c(w)`` for each ``word`` as ``toxic_alone`` and ``ordinary_alone``."""
        totals = self.totals
        pooled_probability = (
            F.col("kinds") - discount + discount * totals.words / (totals.words + 1)
        ) / totals.kinds

        def unigram_probability(name: str) -> Column:
            discounted_count = F.greatest(F.col(f"{name}_kinds") - discount, F.lit(0.0))
            mass = (
                discounted_count
                + discount * totals[f"{name}_words"] * pooled_probability
            )
            return (mass / totals[f"{name}_kinds"]).alias(f"{name}_alone")

        return self.words.select(
            F.col("expression").alias("word"), *map(unigram_probability, _CLASSES)
        )

    def log_ratios(self, ngram_counts: DataFrame, discount: float) -> DataFrame:
        """Compute each n-gram's log ``ratio``. No bigram has history 0, so unigrams back off fully to ``P_c(w)``."""
        ngrams = ngram_counts.withColumns(
            {"word": _last_word(), "history": _previous_word()}
        )
        history_counts = (
            self.pairs.withColumn("history", _previous_word())
            .join(broadcast_if_small(ngrams.select("history")), "history", "left_semi")
            .groupBy("history")
            .agg(
                *(F.sum(name).alias(f"{name}_after") for name in _CLASSES),
                *(
                    F.count_if(F.col(name) > 0).alias(f"{name}_kinds_after")
                    for name in _CLASSES
                ),
            )
        )

        def interpolated_probability(name: str) -> Column:
            unigram_probability = F.col(f"{name}_alone")
            history_count = F.col(f"{name}_after")
            mass = (
                F.greatest(F.col(name) - discount, F.lit(0.0))
                + discount * F.col(f"{name}_kinds_after") * unigram_probability
            )
            return F.when(history_count > 0, mass / history_count).otherwise(
                unigram_probability
            )

        ngram_stats = self.word_probabilities(discount).join(
            broadcast_if_small(ngrams), "word"
        )
        ngram_stats = ngram_stats.join(history_counts, "history", "left")
        return ngram_stats.select(
            "expression",
            F.log(
                interpolated_probability("toxic") / interpolated_probability("ordinary")
            ).alias("ratio"),
        )

    def stem_ratios(self, forms: DataFrame, discount: float) -> DataFrame:
        """Compute each stem's log ``ratio`` over the given word ``forms``."""
        ratio = F.log(F.sum("toxic_alone") / F.sum("ordinary_alone"))
        return (
            self.word_probabilities(discount)
            .join(forms, "word")
            .groupBy("expression")
            .agg(ratio.alias("ratio"))
        )


def _last_word() -> Column:
    return F.shiftleft(F.shiftright("expression", 32), 32)


def _previous_word() -> Column:
    return F.col("expression").bitwiseAND(2**32 - 1)


def _differ_significantly(
    toxic_count: Column, ordinary_count: Column, totals: Row, min_odds_ratio: float
) -> Column:
    """Test whether the class rates differ by a factor of at least ``min_odds_ratio`` and pass the BIC threshold."""
    toxic_share = totals.toxic_kinds / (totals.toxic_kinds + totals.ordinary_kinds)
    rates = [toxic_count / toxic_share, ordinary_count / (1 - toxic_share)]
    log_likelihood_gains = [
        F.when(
            count > 0, count * F.log(rate / (toxic_count + ordinary_count))
        ).otherwise(0.0)
        for count, rate in zip((toxic_count, ordinary_count), rates)
    ]
    return (2 * sum(log_likelihood_gains) >= math.log(totals.kinds)) & (
        F.greatest(*rates) >= min_odds_ratio * F.least(*rates)
    )


def _filter_significant(
    counts: DataFrame, totals: Row, min_odds_ratio: float
) -> DataFrame:
    return counts.filter(
        _differ_significantly(F.col("toxic"), F.col("ordinary"), totals, min_odds_ratio)
    )


def _confirm_candidates(
    examples: DataFrame,
    candidates: NGramLookupTable,
    totals: Row,
    min_odds_ratio: float,
) -> DataFrame:
    """Keep the candidates that remain significant after deduplicating occurrences by document and by context.

    This prevents rare words in one heavily duplicated or repetitive document from being treated as toxic.
    """
    occurrences = candidates.apply(
        examples, _find_first_occurrences, _OCCURRENCE_SCHEMA, carried=["label"]
    )
    deduplicated_counts = (
        occurrences.distinct()
        .groupBy("expression")
        .agg(
            F.count_if(F.col("label") == 1).alias("toxic"),
            F.count_if(F.col("label") == 0).alias("ordinary"),
        )
    )
    return candidates.rows.join(
        _filter_significant(deduplicated_counts, totals, min_odds_ratio),
        "expression",
        "left_semi",
    )


def _compute_significant_ratios(
    examples: DataFrame,
    counts: _NGramCounts,
    checkpoints: CheckpointStore,
    discount: float,
    min_odds_ratio: float,
    broadcast_entries: int,
) -> DataFrame:
    """Compute the log ``ratio`` of each significant bigram, unigram and stem."""
    ngram_counts = counts.pairs.union(counts.words.select(*counts.pairs.columns))
    candidates = checkpoints.store(
        _filter_significant(ngram_counts, counts.totals, min_odds_ratio),
        "candidate-words",
    )
    pooled_forms = counts.forms.join(
        broadcast_if_small(candidates.select("expression").toDF("word")),
        "word",
        "left_anti",
    )
    stem_counts = pooled_forms.groupBy("expression").agg(
        *(F.sum(name).alias(name) for name in _CLASSES)
    )
    candidates = checkpoints.store(
        candidates.union(
            _filter_significant(stem_counts, counts.totals, min_odds_ratio)
        ),
        "candidate-expressions",
    )
    candidate_lookup = NGramLookupTable(
        candidates,
        lambda rows: KeyIndex(rows["expression"].to_numpy()),
        broadcast_entries,
    )
    significant = checkpoints.store(
        _confirm_candidates(examples, candidate_lookup, counts.totals, min_odds_ratio),
        "telling-expressions",
    )
    stem_ratios = counts.stem_ratios(
        pooled_forms.join(broadcast_if_small(significant), "expression", "left_semi"),
        discount,
    )
    return counts.log_ratios(
        significant.filter(F.col("expression") > 0), discount
    ).union(stem_ratios)


def _compute_document_ratios(
    docs: DataFrame, ratios: NGramLookupTable, carried: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``carried`` columns, with its text replaced by the log-likelihood ``ratio``."""

    def score_batch(rows: pa.RecordBatch, lookup: LogRatios) -> pa.RecordBatch:
        return rows.drop_columns("text").append_column(
            "ratio", lookup.compare(rows["text"])
        )

    passthrough_dtypes = select_doc_columns(docs, *carried).drop("text").dtypes
    return ratios.apply(
        docs,
        score_batch,
        ", ".join(map(" ".join, [*passthrough_dtypes, ("ratio", _RATIO_TYPE)])),
        carried,
    )


def _calibration_features() -> list[Column]:
    """Return the asinh-scaled log ratio per 100 words and total log ratio excluding the most toxic word."""
    return [F.asinh(100 * F.col("ratio.per_word")), F.asinh("ratio.corroboration")]


@dataclass(frozen=True)
class ToxicityModel:
    ratios: NGramLookupTable
    intercept: float
    weights: list[float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``log_likelihood_ratio`` and ``score``, the probability that it's toxic.

        The ratio is the text's toxic minus ordinary log-likelihood, divided by its word count. A null or empty text has
        a ratio of 0 and scores like any text with no significant n-grams. Duplicate rows and rows without an id are
        scored normally, and other columns are ignored.
        """
        logit = self.intercept + sum(
            weight * feature
            for weight, feature in zip(self.weights, _calibration_features())
        )
        return _compute_document_ratios(docs, self.ratios).select(
            "doc_id",
            F.col("ratio.per_word").alias("log_likelihood_ratio"),
            probability(logit).alias("score"),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    discount: float = 0.75,
    min_odds_ratio: float = 4.0,
    calibration_rows: int = 20_000,
    broadcast_entries: int = 2**21,
) -> ToxicityModel:
    """Fit both bigram models on all documents that ``labels(doc_id, label)`` marks toxic (1) or ordinary (0).

    All significant n-grams are kept. The lookup table is broadcast if it has at most ``broadcast_entries`` entries
    (16 bytes each) and joined otherwise, with the same result. The three calibration parameters that map a ratio to a
    probability are fitted on at most ``calibration_rows`` documents.

    Words are runs of letters and digits, with A to Z lowercased, and text is the only model input. Rows without an id
    or label are skipped, duplicate rows add to the counts, and other columns are ignored. If either class has no
    words, every text gets the same score, which is near 0 if there are no examples at all.
    """
    examples = get_labelled_texts(docs, labels)
    with CheckpointStore() as checkpoints:
        counts = _NGramCounts(examples, checkpoints)
        if counts.totals.toxic and counts.totals.ordinary:
            significant_ratios = _compute_significant_ratios(
                examples,
                counts,
                checkpoints,
                discount,
                min_odds_ratio,
                broadcast_entries,
            )
            significant_ratios = materialize(significant_ratios, "toxicity-ratios")
        else:
            significant_ratios = create_local_df(
                docs.sparkSession, {"expression": "bigint", "ratio": "double"}
            )
    ratios = NGramLookupTable(significant_ratios, LogRatios, broadcast_entries)
    sample = _compute_document_ratios(
        get_labelled_texts(docs, labels, calibration_rows), ratios, carried=["label"]
    )
    features, targets = collect_feature_matrix(
        sample, F.struct(*_calibration_features()), calibration_rows
    )
    # Always include the empty text as an ordinary example.
    intercept, weights = fit_logistic(
        np.vstack((features, [0.0, 0.0])), np.append(targets, 0), ridge=0.3
    )
    return ToxicityModel(ratios, intercept, weights.tolist())
