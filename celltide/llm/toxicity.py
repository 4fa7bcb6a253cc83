"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

The model is trained on a bounded sample of the labels. The remaining labels are held out for
calibration: they determine the margin that best separates the classes in each language, and scores
are shifted so that this margin always maps to :data:`DECISION_THRESHOLD`. The language is detected
from the text, so a score depends only on the text.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.llm.corpus import map_texts, stored, select_texts
from celltide.llm.examples import normalize_labels, sample_labelled_docs
from celltide.llm.languages import LANGUAGES, detect_languages
from celltide.llm.ragged import to_binary_array
from celltide.llm.text_cnn import FEATURES_PER_WORD, TextCnn, hash_features, split_words

DECISION_THRESHOLD = 0.7
MAX_EXAMPLES = 12_000
MAX_SAMPLE_BYTES = 32 * 2**20

_CALIBRATION_FOLDS = 5
_MARGIN_STEP, _MARGIN_LIMIT = 0.1, 20.0
# Minority-class count at which a language's own threshold and the prior are weighted equally.
_PRIOR_SAMPLE_SIZE = 20


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and score the full text of every row.

    Returns ``doc_id``, the detected ``language`` and a ``score`` from 0 to 1. Training uses at most
    ``max_examples`` labelled documents of any length and at most ``max_sample_bytes`` of text in
    total; these limits bound the data collected to the driver. Null labels are ignored. Empty text
    is scored like out-of-vocabulary text. If either class is missing, no text is scored as toxic.
    """
    labels = normalize_labels(labels)
    is_holdout = (
        F.pmod(F.xxhash64("doc_id", F.lit("calibration")), _CALIBRATION_FOLDS) == 0
    )
    # Include the holdout labels if the training sample would otherwise be missing a class.
    for train_labels in (labels.filter(~is_holdout), labels):
        sample = sample_labelled_docs(
            docs, train_labels, max_examples, max_sample_bytes
        )
        examples = stored(
            map_texts(sample, _extract_features, "features BINARY"), "examples"
        )
        if has_both_classes := examples.select("label").distinct().count() == 2:
            break
    margins = stored(predict_margins(docs, _fit(examples)), "margins")
    holdout = margins.join(
        labels.join(examples.select("doc_id"), "doc_id", "left_anti"), "doc_id"
    )
    thresholds = (
        calibrate(holdout) if has_both_classes else dict.fromkeys(LANGUAGES, 0.0)
    )
    return margins.select(
        "doc_id", "language", calibrated_score(thresholds).alias("score")
    )


def predict_margins(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``language`` and the model's uncalibrated ``margin``."""

    def predict_batch(texts: pa.Array) -> list:
        words = split_words(texts)
        return [
            detect_languages(words),
            model.margins(hash_features(words), words.offsets),
        ]

    return map_texts(
        select_texts(docs), predict_batch, "language STRING, margin DOUBLE"
    )


def calibrate(labelled: DataFrame) -> dict[str, float]:
    """Compute per-language thresholds from a histogram of ``language``, ``margin`` and ``label``.

    With few labels, a language's threshold shrinks towards the global threshold, which in turn
    shrinks towards 0.
    """
    half_bins = round(_MARGIN_LIMIT / _MARGIN_STEP)
    margin_bin = F.floor(F.col("margin") / _MARGIN_STEP)
    margin_bin = (
        F.least(F.greatest(margin_bin, F.lit(-half_bins)), F.lit(half_bins - 1))
        + half_bins
    ).alias("step")
    counts = np.zeros((len(LANGUAGES), 2, 2 * half_bins))
    for language, label, bin_index, count in (
        labelled.groupBy("language", "label", margin_bin).count().collect()
    ):
        counts[LANGUAGES.index(language), label, bin_index] = count
    global_threshold = _select_threshold(counts.sum(axis=0), 0.0)
    return {
        language: _select_threshold(histogram, global_threshold)
        for language, histogram in zip(LANGUAGES, counts)
    }


def calibrated_score(thresholds: dict[str, float]) -> Column:
    """Map ``margin`` to a score that is :data:`DECISION_THRESHOLD` at the language's threshold."""
    threshold_map = F.create_map(
        *(F.lit(part) for entry in thresholds.items() for part in entry)
    )
    shifted_margin = F.col("margin") - threshold_map[F.col("language")]
    return 1 / (
        1
        + F.exp(
            -shifted_margin - math.log(DECISION_THRESHOLD / (1 - DECISION_THRESHOLD))
        )
    )


def _select_threshold(counts: np.ndarray, prior: float) -> float:
    """Return the median of the thresholds that maximize F1, shrunk towards ``prior``."""
    false_positives, true_positives = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    support = min(false_positives[0], true_positives[0])
    if not support:
        return prior
    f1 = 2 * true_positives / (true_positives + false_positives + true_positives[0])
    best_threshold = (
        np.median(np.flatnonzero(f1 == f1.max())) * _MARGIN_STEP - _MARGIN_LIMIT
    )
    return float(
        prior + (best_threshold - prior) * support / (support + _PRIOR_SAMPLE_SIZE)
    )


def _extract_features(texts: pa.Array) -> list:
    words = split_words(texts)
    return [
        to_binary_array(hash_features(words).ravel(), FEATURES_PER_WORD * words.offsets)
    ]


def _fit(examples: DataFrame) -> TextCnn:
    """Stream the examples into one buffer, ordered by content for determinism, and fit a model."""
    sorted_examples = examples.select("label", "features").orderBy(
        F.xxhash64("features"), "label"
    )
    buffer = bytearray()
    byte_offsets = [0]
    labels = []
    # Deduplicate: repeated copies of a text would make its neutral words look predictive.
    for (label, features), _ in itertools.groupby(sorted_examples.toLocalIterator()):
        buffer += features
        byte_offsets.append(len(buffer))
        labels.append(label)
    word_features = np.frombuffer(buffer, np.int32).reshape(-1, FEATURES_PER_WORD)
    offsets = np.array(byte_offsets) // (FEATURES_PER_WORD * word_features.itemsize)
    return TextCnn.fit(word_features, offsets, np.array(labels, dtype=np.int64))
