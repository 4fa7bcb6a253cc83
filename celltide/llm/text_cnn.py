"""A convolutional text classifier (Kim, 2014) on hashed words, with NumPy training and inference.

A word's embedding is the sum of hashed embeddings for the full word and its byte prefixes, so
unseen inflections still contribute. Filters of several widths are convolved over the whole text,
followed by k-max pooling (Kalchbrenner et al., 2014) and a logistic output layer. Keeping the top k
activations distinguishes one ambiguous word in a long text from several consistent signals.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from celltide.llm.ragged import (
    WHITESPACE,
    Words,
    build_byte_table,
    hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
)
from celltide.llm.rule_ensemble import sigmoid

KERNEL_WIDTHS = (1, 2, 3)
NUM_FILTERS = 4
POOL_TOP_K = 3
EMBEDDING_DIM = 8
BUCKET_BITS = 20
STEM_BYTES = (5, 7)
FEATURES_PER_WORD = 1 + len(STEM_BYTES)

_WORD_TABLE = build_byte_table(WHITESPACE + string.punctuation.encode())
_PADDING = max(KERNEL_WIDTHS) - 1
_WINDOW_WORDS = 2**17
_BATCH_SIZE = 32
_MIN_STEPS = 400
_EPOCHS = 3
_MIN_DOC_FREQUENCY = 2
_WORD_DROPOUT = 0.15
_RUNNER_UP_DROPOUT = 0.25


def split_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on whitespace and ASCII punctuation."""
    return Words.of(pc.utf8_lower(texts), _WORD_TABLE)


def hash_features(words: Words) -> np.ndarray:
    """Return one row of hash buckets per word, covering the full word and each of its stems."""
    hashes = np.column_stack([words.hashes(size) for size in (None, *STEM_BYTES)])
    return (
        hashes * hash_multipliers(hashes.shape[1]) >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int32)


@dataclass
class TextCnn:
    """Text CNN. Row 0 of ``embeddings`` is zero, used for padding and out-of-vocabulary buckets."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> TextCnn:
        """Train with mini-batch Adam. If a class is missing, all texts get the same margin."""
        rng = np.random.default_rng(0)
        model = cls._initial(features, offsets, labels, rng)
        if not 0 < labels.sum() < len(labels):
            model.weights[:] = 0
            return model
        bucket_to_row = model._row_of_bucket()
        lengths = np.diff(offsets)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        # Stratify so that a quarter of each batch is positive, regardless of class imbalance.
        # Sampling is without replacement, so a batch is never larger than the training set.
        counts = np.minimum(
            [_BATCH_SIZE - _BATCH_SIZE // 4, _BATCH_SIZE // 4],
            [*map(len, class_indices)],
        )
        optimiser = _Adam()
        for _ in range(max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_SIZE)):
            samples = [
                rng.choice(indices, n, replace=False)
                for indices, n in zip(class_indices, counts)
            ]
            batch = np.concatenate(samples)
            rows = bucket_to_row[
                features[concat_ranges(offsets[batch], lengths[batch])]
            ]
            rows[rng.random(len(rows)) < _WORD_DROPOUT, 0] = 0
            # For some texts keep only each filter's top activation, so one strong word suffices.
            top1_only = rng.random(len(batch)) < _RUNNER_UP_DROPOUT
            model._train_step(
                rows,
                lengths_to_offsets(lengths[batch]),
                labels[batch],
                top1_only,
                optimiser,
            )
        return model

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds of each text. Long texts are processed in overlapping windows."""
        rows, offsets = _pad_sequences(self._rows(features), offsets)
        pooled = np.zeros(
            (POOL_TOP_K, len(offsets) - 1, len(self.biases)), dtype=np.float32
        )
        for start in range(0, offsets[-1], _WINDOW_WORDS):
            activations = self._responses(
                self._embed(rows[start : start + _WINDOW_WORDS + _PADDING])
            )
            window_offsets = np.clip(offsets - start, 0, activations.shape[1])
            text_indices = np.flatnonzero(np.diff(window_offsets))
            top_values, _ = _k_max_pool(
                activations,
                window_offsets[text_indices],
                window_offsets[text_indices + 1],
            )
            merged = np.sort(
                np.concatenate([pooled[:, text_indices], top_values]), axis=0
            )
            pooled[:, text_indices] = merged[::-1][:POOL_TOP_K]
        # Round off floating-point noise, which can depend on the other texts in the batch.
        return np.round(self._weigh(pooled), 3)

    @classmethod
    def _initial(cls, features, offsets, labels, rng: np.random.Generator) -> TextCnn:
        """Seed one embedding dimension with positive-class evidence and weight the filters on it.

        Max pooling only propagates gradients to the selected words, and with random initialization
        those are rarely the two or three informative words in a long text.
        """
        counts = np.zeros((2, 2**BUCKET_BITS), dtype=np.int32)
        for start, end, label in zip(offsets[:-1], offsets[1:], labels):
            counts[label, features[start:end].ravel()] += 1
        buckets = np.flatnonzero(counts.sum(axis=0) >= _MIN_DOC_FREQUENCY)
        negatives, positives = counts[:, buckets]
        # Wilson score lower bound on the positive rate among texts that contain the feature.
        total, z = negatives + positives, 2.0
        spread = z * np.sqrt(negatives * positives / total + z * z / 4)
        lower_bound = (positives + z * z / 2 - spread) / (total + z * z)
        embeddings = np.zeros((len(buckets) + 1, EMBEDDING_DIM), dtype=np.float32)
        embeddings[1:, 0] = np.maximum(
            lower_bound - labels.sum() / max(len(labels), 1), 0
        )
        widths = np.repeat(KERNEL_WIDTHS, NUM_FILTERS)
        filters = rng.normal(0, 0.05, (max(KERNEL_WIDTHS), len(widths), EMBEDDING_DIM))
        filters[0, :, 0] += 1
        filters *= _filter_mask()
        biases = np.zeros(len(widths), np.float32)
        weights = np.full((POOL_TOP_K, len(widths)), 0.6 / POOL_TOP_K)
        return cls(
            buckets,
            embeddings,
            filters.astype(np.float32),
            biases,
            weights,
            np.array(-4.0),
        )

    def _rows(self, features: np.ndarray) -> np.ndarray:
        return self._row_of_bucket()[features]

    def _row_of_bucket(self) -> np.ndarray:
        bucket_to_row = np.zeros(2**BUCKET_BITS, dtype=np.int32)
        bucket_to_row[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return bucket_to_row

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def _responses(self, embedded: np.ndarray) -> np.ndarray:
        """Return activations: a row per filter, a column per position the widest filter fits."""
        num_positions = len(embedded) - _PADDING
        activations = (
            self.filters[0] @ embedded[:num_positions].T + self.biases[:, None]
        )
        for shift in range(1, max(KERNEL_WIDTHS)):
            activations += (
                self.filters[shift] @ embedded[shift : shift + num_positions].T
            )
        return activations

    def _weigh(self, pooled: np.ndarray) -> np.ndarray:
        return np.einsum("ktf,kf->t", pooled, self.weights) + self.intercept

    def _train_step(self, rows, offsets, labels, top1_only, optimiser: _Adam) -> None:
        rows, offsets = _pad_sequences(rows, offsets)
        embedded = self._embed(rows)
        pooled, top_positions = _k_max_pool(
            self._responses(embedded), offsets[:-1], offsets[1:]
        )
        pooled[1:, top1_only] = 0
        logit_grads = (sigmoid(self._weigh(pooled)) - labels) / len(labels)
        activation_grads = np.vstack(
            logit_grads[:, None] * self.weights[:, None] * (pooled > 0)
        )
        top_positions = np.vstack(top_positions)
        windows = top_positions + np.arange(max(KERNEL_WIDTHS))[:, None, None]
        word_grads = (
            activation_grads[None, :, :, None] * self.filters[:, None]
        ).reshape(-1, EMBEDDING_DIM)
        active_rows, inverse = np.unique(
            rows[windows.ravel()].ravel(), return_inverse=True
        )
        embedding_grads = np.zeros((len(active_rows), EMBEDDING_DIM))
        np.add.at(
            embedding_grads, inverse, np.repeat(word_grads, rows.shape[1], axis=0)
        )
        filter_grads = (
            np.einsum("tf,stfd->sfd", activation_grads, embedded[windows])
            * _filter_mask()
        )
        optimiser.step("weights", self.weights, logit_grads @ pooled)
        optimiser.step("intercept", self.intercept, logit_grads.sum())
        optimiser.step("biases", self.biases, activation_grads.sum(axis=0))
        optimiser.step("filters", self.filters, filter_grads)
        # Plain SGD keeps updates proportional to the gradient, so rare words stay near zero.
        self.embeddings[active_rows] -= (
            0.1 * embedding_grads * (active_rows > 0)[:, None]
        ).astype(np.float32)


class _Adam:
    def __init__(self, learning_rate: float = 0.005) -> None:
        self._rate, self._moments = learning_rate, {}

    def step(self, name: str, params: np.ndarray, gradient: np.ndarray) -> None:
        count, mean, mean_square = self._moments.get(name, (0, 0.0, 0.0))
        count += 1
        mean = 0.9 * mean + 0.1 * gradient
        mean_square = 0.99 * mean_square + 0.01 * gradient**2
        self._moments[name] = count, mean, mean_square
        update = (
            mean / (1 - 0.9**count) / (np.sqrt(mean_square / (1 - 0.99**count)) + 1e-4)
        )
        params -= (self._rate * update).astype(params.dtype)


def _filter_mask() -> np.ndarray:
    """Return a mask that zeroes each filter beyond its width, as all filters share one array."""
    return (
        np.arange(max(KERNEL_WIDTHS))[:, None] < np.repeat(KERNEL_WIDTHS, NUM_FILTERS)
    )[:, :, None]


def _pad_sequences(
    rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad before every text and after the last, so that no filter spans two texts."""
    padded_offsets = offsets + _PADDING * np.arange(len(offsets))
    padded = np.zeros((padded_offsets[-1] + _PADDING, rows.shape[1]), dtype=rows.dtype)
    padded[concat_ranges(padded_offsets[:-1] + _PADDING, np.diff(offsets))] = rows
    return padded, padded_offsets


def _k_max_pool(
    activations: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k activations (after ReLU) and their positions, by rank, text and filter.

    Modifies ``activations`` in place, setting the selected entries to ``-inf``.
    """
    filter_indices = np.arange(len(activations))
    top_values = []
    top_positions = []
    for _ in range(POOL_TOP_K):
        positions = np.array(
            [
                start + activations[:, start:end].argmax(axis=1)
                for start, end in zip(starts, ends)
            ]
        )
        top_values.append(np.maximum(activations[filter_indices, positions], 0))
        top_positions.append(positions)
        activations[filter_indices, positions] = -np.inf
    return np.array(top_values), np.array(top_positions)
