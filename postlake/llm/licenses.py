"""Detect licence notices with a paragraph classifier and confirm them against templates.

A multinomial logistic regression over word unigrams and bigrams labels each paragraph with a licence family,
``unknown`` (a licence grant of no known family) or ``none``. No labelled data is needed: positives are augmented
templates and negatives are sampled from the corpus itself. A held-out set calibrates the probabilities and sets the
confidence threshold below which a family becomes ``unknown``. A prediction is *confirmed* if the paragraph also
contains most of one of that family's templates.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm import license_texts
from postlake.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    mix64,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
    reduce_lists,
    find_run_offsets,
)
from postlake.llm.fitting import bounded_sample
from postlake.llm.steps import select_doc_columns
from postlake.llm.tasks import broadcast_model, make_text_udf
from postlake.llm.words import ALPHANUMERIC, Words
from postlake.operators.relational import with_column_computed_once

CLASSES = (
    "none",
    "unknown",
    *dict.fromkeys([*license_texts.LICENSE_NAMES, *license_texts.NOTICES]),
)
_NONE, _UNKNOWN = 0, 1

_NOTICES_TYPE = """array<struct<
    start: long, end: long, family: string, probability: double, similarity: double, confirmed: boolean
>>"""
_MAX_BACKGROUND_LINE_CHARS = 2000
_EXAMPLES_PER_CLASS = 240


def _find_paragraph_offsets(words: Words) -> np.ndarray:
    """Return paragraph boundaries as word offsets. A newline only ends a paragraph after a sentence or a blank line."""
    data = np.frombuffer(b"  " + words.data, np.uint8)
    newlines = np.flatnonzero(data == ord("\n"))
    prev_bytes = data[newlines - 1 - (data[newlines - 1] == ord("\r"))]
    return np.union1d(
        words.bounds,
        np.searchsorted(
            words.starts, newlines[np.isin(prev_bytes, list(b".!?\n"))] - 2
        ),
    )


def _hash_ngrams(words: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the unigram and bigram ending at each word. The bigram hash is 0 at a paragraph start."""
    unigrams = words.hashes()
    bigrams = mix64(np.roll(unigrams, 1)) + unigrams
    bigrams[offsets[offsets < len(words)]] = 0
    return unigrams, bigrams


class _TemplateIndex:
    """N-gram feature vocabulary built from the known licence texts, with normalised bigram weights per template."""

    def __init__(self):
        families, texts = zip(*license_texts.build_templates())
        self.template_classes = np.array([CLASSES.index(family) for family in families])
        words = Words(
            pa.array(
                [
                    *texts,
                    *license_texts.OTHER_LICENSE_NAMES,
                    *license_texts.HARD_NEGATIVES,
                ]
            ),
            ALPHANUMERIC,
        )
        unigrams, bigrams = _hash_ngrams(words, words.bounds)
        self.index = KeyIndex(np.concatenate((unigrams, bigrams[bigrams != 0])))
        positions, features = self.index.find(bigrams[: words.bounds[len(texts)]])
        self._shares = np.zeros((len(self.index.keys), len(texts)), np.float32)
        self._shares[features, words.owners()[positions]] = 1
        self._shares /= self._shares.sum(axis=0)

    def features(
        self, words: Words, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's distinct feature indices as a flat array and its offsets."""
        paragraph_ids = offsets_to_parent_indices(offsets)
        matches = [self.index.find(ngrams) for ngrams in _hash_ngrams(words, offsets)]
        keys = np.sort(
            np.concatenate(
                [
                    (paragraph_ids[positions] << 32) | features
                    for positions, features in matches
                ]
            )
        )
        keys = keys[find_run_offsets(keys)[:-1]]
        return keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, np.arange(len(offsets)))

    def features_of(self, paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = Words(pa.array(paragraphs, pa.string()), ALPHANUMERIC)
        return self.features(words, words.bounds)

    def similarities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the fraction of each template's bigrams contained in each paragraph."""
        return reduce_lists(np.add, self._shares[features], offsets)


def _compute_feature_scales(offsets: np.ndarray) -> np.ndarray:
    """Return each paragraph's L2 normalisation factor, smoothed to down-weight paragraphs with very few features."""
    return (1 / np.sqrt(np.diff(offsets) + 8, dtype=np.float32))[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LicenseModel:
    wordings: _TemplateIndex
    weights: np.ndarray
    intercepts: np.ndarray
    least_confidence: float
    held_out_accuracy: float

    def notices(self, texts: pa.Array, least_similarity: float) -> pa.Array:
        """Return a ``_NOTICES_TYPE`` value per text, listing all paragraphs not classified as ``none``."""
        words = Words(texts, ALPHANUMERIC)
        paragraph_offsets = _find_paragraph_offsets(words)
        features, offsets = self.wordings.features(words, paragraph_offsets)
        probs = _softmax(
            reduce_lists(np.add, self.weights[features], offsets)
            * _compute_feature_scales(offsets)
            + self.intercepts
        )
        detected = np.flatnonzero(probs[:, _NONE] < 0.5)
        classes = probs[detected, 1:].argmax(axis=1) + 1
        confidence = probs[detected, 1:].max(axis=1)
        classes[confidence < self.least_confidence] = _UNKNOWN

        counts = np.diff(offsets)[detected]
        similarities = self.wordings.similarities(
            features[concat_ranges(offsets[detected], counts)],
            lengths_to_offsets(counts),
        )
        family_mask = self.wordings.template_classes == classes[:, None]
        similarity = (similarities * family_mask).max(axis=1).astype(float).round(4)
        notice_offsets = np.searchsorted(paragraph_offsets[detected], words.bounds)
        text_starts = words.bounds[offsets_to_parent_indices(notice_offsets)]
        notices = to_struct_array(
            start=paragraph_offsets[detected] - text_starts,
            end=paragraph_offsets[detected + 1] - text_starts,
            family=pa.array(CLASSES).take(classes),
            probability=probs[detected, classes].astype(float),
            similarity=similarity,
            confirmed=(classes != _UNKNOWN) & (similarity >= least_similarity),
        )
        return to_list_array(notices, notice_offsets)


def _sample_background_lines(
    docs: DataFrame, max_lines: int, template_index: _TemplateIndex
) -> list[str]:
    """Collect one line per sampled document, excluding lines that resemble a template."""
    lines = F.filter(
        F.split("text", "\n"),
        lambda line: F.length(line).between(1, _MAX_BACKGROUND_LINE_CHARS),
    )
    sample = bounded_sample(select_doc_columns(docs), max_lines).select(
        "doc_id", lines.alias("lines")
    )
    sampled_line = F.get(
        "lines", F.pmod(F.hash("doc_id"), F.greatest(F.size("lines"), F.lit(1)))
    )
    texts = sorted(
        row[0]
        for row in sample.select(F.make_valid_utf8(sampled_line)).collect()
        if row[0]
    )
    max_similarities = template_index.similarities(
        *template_index.features_of(texts)
    ).max(axis=1)
    return [
        text for text, similarity in zip(texts, max_similarities) if similarity < 0.5
    ]


def _generate_training_examples(
    background: list[str], rng: random.Random
) -> list[tuple[str, int]]:
    """Return shuffled (paragraph, label) pairs, augmented by truncation, version suffixes and background text."""
    templates = license_texts.build_templates()
    vocabulary = sorted({word for _, text in templates for word in text.split()})
    background = [*background, *license_texts.HARD_NEGATIVES]
    unknown_names = [
        *license_texts.OTHER_LICENSE_NAMES,
        *("the Xyz License", "the Xyz Licence", "the Xyz Public License") * 2,
    ]
    class_texts = {
        name: [text for family, text in templates if family == name] for name in CLASSES
    }
    class_texts["unknown"] = [
        grant.format(name)
        for grant in license_texts.GRANT_TEMPLATES
        for name in unknown_names
    ]
    class_texts["unknown"] += [license_texts.SPDX_TAG_TEMPLATE.format("Xyz")] * len(
        unknown_names
    )
    class_texts["none"] = list(license_texts.HARD_NEGATIVES)

    def sample_augmented_text(name: str) -> str:
        is_notice = name in license_texts.NOTICES and rng.random() < 0.3
        text = rng.choice(
            license_texts.NOTICES[name] if is_notice else class_texts[name]
        )
        if len(words := text.split()) > 6 and rng.random() < 0.4:
            # A grant ends with the licence name, so only notices can also be truncated at the end.
            end = len(words) - (
                rng.randint(0, len(words) // 2)
                if is_notice and "GNU" not in words
                else 0
            )
            text = " ".join(words[rng.randint(0, end // 3) : end])
        if rng.random() < 0.25:
            text += f" version {rng.randint(1, 4)}" + rng.choice(("", ".0", ".1"))
        return (
            " ".join(rng.sample([text, rng.choice(background)], 2))
            if rng.random() < 0.35
            else text
        )

    examples = [
        (sample_augmented_text(name), label)
        for label, name in enumerate(CLASSES)
        for _ in range(_EXAMPLES_PER_CLASS)
    ]
    # Add random sequences of licence words as negatives, since vocabulary alone doesn't make a notice.
    lengths = rng.choices((0, 1, 2, 4, 8, 30), k=4 * _EXAMPLES_PER_CLASS)
    random_negatives = [
        " ".join(rng.choices(vocabulary, k=length)) for length in lengths
    ]
    examples += [(text, _NONE) for text in background + random_negatives]
    return rng.sample(examples, len(examples))


def _fit_softmax(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    epochs: int = 30,
    batch_size: int = 128,
) -> np.ndarray:
    """Fit multinomial logistic regression with mini-batch AdaGrad and a small L2 penalty. Rows must be pre-shuffled."""
    weights = np.zeros((design_matrix.shape[1], len(CLASSES)), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-6)
    targets = np.eye(len(CLASSES), dtype=np.float32)[labels]
    for start in list(range(0, len(design_matrix), batch_size)) * epochs:
        batch = design_matrix[start : start + batch_size]
        grad = (
            batch.T
            @ (_softmax(batch @ weights) - targets[start : start + batch_size])
            / batch_size
            + 1e-6 * weights
        )
        squared_grad_sum += grad**2
        weights -= grad / np.sqrt(squared_grad_sum)
    return weights


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float]:
    """Return the maximum-likelihood temperature and the lowest confidence threshold (>= 0.5) meeting ``precision``."""

    def log_likelihood(temperature: float) -> float:
        return np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    temperature = max(np.geomspace(0.5, 4, 25).tolist(), key=log_likelihood)
    predicted = logits.argmax(axis=1)
    confidence = _softmax(logits / temperature).max(axis=1)
    for threshold in np.arange(0.5, 0.99, 0.01).tolist():
        accepted = (predicted > _UNKNOWN) & (confidence >= threshold)
        if np.sum(accepted & (predicted == labels)) >= precision * accepted.sum():
            break
    return temperature, threshold


def fit_license_model(
    docs: DataFrame, background_lines: int = 3000, precision: float = 0.99
) -> LicenseModel:
    """Train the classifier, using at most ``background_lines`` corpus lines as negative examples.

    Only those lines, of up to 2,000 characters each, are collected to the driver. The confidence threshold is tuned so
    that family predictions reach ``precision`` on the held-out set. An empty corpus still produces a usable model.
    """
    template_index = _TemplateIndex()
    texts, labels = zip(
        *_generate_training_examples(
            _sample_background_lines(docs, background_lines, template_index),
            random.Random(0),
        )
    )
    features, offsets = template_index.features_of(list(texts))
    design_matrix = np.zeros(
        (len(texts), len(template_index.index.keys) + 1), np.float32
    )
    design_matrix[offsets_to_parent_indices(offsets), features] = (
        _compute_feature_scales(offsets)[offsets_to_parent_indices(offsets), 0]
    )
    design_matrix[:, -1] = 1
    labels = np.array(labels)
    n_held_out = len(texts) // 5
    weights = _fit_softmax(design_matrix[n_held_out:], labels[n_held_out:])
    logits = design_matrix[:n_held_out] @ weights
    temperature, min_confidence = _calibrate(logits, labels[:n_held_out], precision)
    accuracy = float(np.mean(logits.argmax(axis=1) == labels[:n_held_out]))
    return LicenseModel(
        template_index,
        weights[:-1] / temperature,
        weights[-1] / temperature,
        min_confidence,
        accuracy,
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, least_similarity: float = 0.6
) -> DataFrame:
    """Classify every paragraph of every document, and add or replace three columns.

    ``notices`` lists the paragraphs that grant or reserve rights, with their word span, ``family``, ``probability``,
    ``similarity`` to the family's nearest template, and a ``confirmed`` flag based on that similarity. ``licenses``
    holds the sorted confirmed families. ``needs_review`` is true if any notice is unknown or unconfirmed.

    Null or empty text has no notices. Rows are scanned independently. Each paragraph is assigned at most one family,
    with ties broken by order in ``CLASSES``.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    notices = make_text_udf(
        lambda texts: model_broadcast.value.notices(texts, least_similarity),
        _NOTICES_TYPE,
    )(F.col("text"))
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return with_column_computed_once(docs, "notices", notices).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(confirmed["family"])),
            "needs_review": F.exists("notices", lambda notice: ~notice["confirmed"]),
        }
    )
