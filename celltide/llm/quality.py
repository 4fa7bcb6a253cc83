"""An interpretable quality classifier: a small rule ensemble over simple text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from celltide.llm.corpus import map_texts, select_texts
from celltide.llm.examples import normalize_labels, sample_labelled_docs
from celltide.llm.ragged import (
    WHITESPACE,
    Words,
    build_byte_table,
    get_byte_buffers,
    mix64,
    reduce_segments,
)
from celltide.llm.rule_ensemble import RuleEnsemble

MAX_EXAMPLES = 20_000

_PUNCTUATION = ".,;:'\"()-?"
# Features that measure the fraction of a text's bytes in each character class.
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PUNCTUATION,
    "exclamation_share": "!",
    "symbol_share": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION + "!"))),
    "line_break_share": "\n",
}
_WORD_STATISTICS = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "distinct_word_share",
    "distinct_pair_share",
    "top_word_share",
)
FEATURE_NAMES = (*_BYTE_CLASSES, *_WORD_STATISTICS)

_WINDOW_WORDS = 64
_WORD_TABLE = build_byte_table(WHITESPACE)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES.values())
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)


def train_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Fit a rule ensemble to the ``label`` (1 for good) of at most ``max_examples`` documents.

    Only the sample's features are collected to the driver. Null labels and labels with no matching
    document are ignored. If there are no labels, the model scores every text 0.5.
    """
    sample = sample_labelled_docs(docs, normalize_labels(labels), max_examples)
    sample = _with_statistics(sample).distinct().toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    features = {name: sample[name].to_numpy() for name in FEATURE_NAMES}
    return RuleEnsemble.fit(features, sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1, based solely on the document's full text."""
    return compute_text_statistics(docs).select(
        "doc_id", model.probability().alias("score")
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the :data:`FEATURE_NAMES` columns, all 0 for a null or empty text."""
    return _with_statistics(select_texts(docs))


def _with_statistics(df: DataFrame) -> DataFrame:
    ddl = ", ".join(f"{name} DOUBLE" for name in FEATURE_NAMES)
    return map_texts(
        df, lambda texts: [*_byte_class_ratios(texts), *_word_statistics(texts)], ddl
    )


def _byte_class_ratios(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = get_byte_buffers(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    sizes = np.maximum(np.diff(offsets), 1)
    return [
        _count(classes == class_id, offsets) / sizes
        for class_id in range(len(_BYTE_CLASSES))
    ]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts, _WORD_TABLE)
    hashes = words.hashes()
    text_idx = words.owners
    offsets = words.offsets
    has_prev = np.diff(text_idx, prepend=-1) == 0
    prev_hashes = np.where(has_prev, np.roll(hashes, 1), np.uint64(0))
    first_bytes = np.frombuffer(words.data, np.uint8)[words.starts]
    is_letter = ((first_bytes >= ord("a")) & (first_bytes <= ord("z"))) | (
        first_bytes >= 0x80
    )
    # Long texts naturally repeat words, so count distinct values within fixed-size windows.
    window_salts = mix64(
        ((np.arange(len(text_idx)) - offsets[text_idx]) // _WINDOW_WORDS).astype(
            np.uint64
        )
    )
    distinct_words, _ = _hash_frequency_stats(hashes + window_salts, text_idx, offsets)
    distinct_bigrams, _ = _hash_frequency_stats(
        mix64(prev_hashes) + hashes + window_salts, text_idx, offsets
    )
    _, top_word_counts = _hash_frequency_stats(hashes, text_idx, offsets)
    totals = [
        reduce_segments(np.add, words.lengths, offsets),
        _count(words.lengths <= 3, offsets),
        _count(~is_letter, offsets),
        _count(hashes == prev_hashes, offsets),
        distinct_words,
        distinct_bigrams,
        top_word_counts,
    ]
    return [
        words.counts.astype(float),
        *(total / np.maximum(words.counts, 1) for total in totals),
    ]


def _count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _hash_frequency_stats(
    hashes: np.ndarray, text_idx: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    keys = np.sort(
        text_idx.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20)
    )
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    run_offsets = np.searchsorted(run_starts, offsets)
    return np.diff(run_offsets), reduce_segments(
        np.maximum, np.diff(run_starts, append=len(keys)), run_offsets
    )
