"""A sparse ensemble of conjunctive rules (Friedman and Popescu, 2008), fitted in NumPy.

Shallow boosted trees are trained on a feature table. Every root-to-node path is a candidate rule,
and an L1-regularised logistic regression selects a sparse subset of the candidates.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_TREES = 40
MAX_DEPTH = 3
L1_PENALTY = 0.001

_MIN_SAMPLES_LEAF = 3
_LEARNING_RATE = 0.3
_LASSO_STEPS = 400


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or a Spark column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Conjunction, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        num_trees: int = NUM_TREES,
        max_depth: int = MAX_DEPTH,
        l1_penalty: float = L1_PENALTY,
    ) -> RuleEnsemble:
        """Fit the ensemble. Unless both classes occur, it predicts the smoothed positive rate."""
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        candidates: dict[bytes, Conjunction] = {}
        if 0 < labels.sum() < len(labels):
            for rule in sorted(
                _iter_tree_paths(features, labels, prior, num_trees, max_depth), key=len
            ):
                # Deduplicate rules that match the same rows, keeping the shortest.
                candidates.setdefault(
                    np.packbits(_rule_mask(rule, features)).tobytes(), rule
                )
        if not candidates:
            return cls(prior, {})
        rules = list(candidates.values())
        rule_matrix = np.column_stack([_rule_mask(rule, features) for rule in rules])
        intercept, weights = _fit_lasso_logistic(rule_matrix, labels, prior, l1_penalty)
        return cls(intercept, {rule: float(w) for rule, w in zip(rules, weights) if w})

    def probability(self) -> Column:
        """Return the predicted probability as an expression over columns named for the features."""
        terms = [
            F.when(
                reduce(operator.and_, (c.holds(F.col(c.statistic)) for c in rule)),
                weight,
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _rule_mask(rule: Conjunction, features: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(features[c.statistic]) for c in rule])


def _iter_tree_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Conjunction]:
    """Boost trees with 50% row and feature subsampling, and yield the path to each node."""
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), prior)
    sort_idx = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_names = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        in_bag = rng.random(len(labels)) < 0.5
        nodes: list[tuple[Conjunction, np.ndarray]] = [
            ((), np.ones(len(labels), dtype=bool))
        ]
        while nodes:
            path, node_mask = nodes.pop()
            train_mask = node_mask & in_bag
            splits = [
                (
                    *_find_best_split(
                        features[name],
                        sort_idx[name][train_mask[sort_idx[name]]],
                        residuals,
                    ),
                    name,
                )
                for name in (sampled_names if len(path) < max_depth else [])
            ]
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain <= 1e-3:
                newton_step = residuals[train_mask].sum() / (
                    hessians[train_mask].sum() + 1
                )
                margins[node_mask] += _LEARNING_RATE * newton_step
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                yield (*path, condition)
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features[name]))
                )


def _find_best_split(
    values: np.ndarray, rows: np.ndarray, residuals: np.ndarray
) -> tuple[float, float]:
    """Return the best split's squared-error gain and threshold. ``rows`` must be in value order."""
    values = values[rows]
    prefix_sums = np.cumsum(residuals[rows])
    left_sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
    left_sizes = left_sizes[
        (left_sizes >= _MIN_SAMPLES_LEAF)
        & (left_sizes <= len(rows) - _MIN_SAMPLES_LEAF)
    ]
    if not len(left_sizes):
        return 0.0, 0.0
    left_sums = prefix_sums[left_sizes - 1]
    total = prefix_sums[-1]
    gains = (
        left_sums**2 / left_sizes
        + (total - left_sums) ** 2 / (len(rows) - left_sizes)
        - total**2 / len(rows)
    )
    split_idx = left_sizes[np.argmax(gains)]
    return float(gains.max()), float(values[split_idx - 1] + values[split_idx]) / 2


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, prior: float, l1_penalty: float
) -> tuple[float, np.ndarray]:
    """Minimise L1-regularised log loss by coordinate descent on deduplicated rows."""
    unique_rows, counts = np.unique(
        np.packbits(np.column_stack([rule_matrix, labels > 0]), axis=1),
        axis=0,
        return_counts=True,
    )
    *columns, targets = np.unpackbits(
        unique_rows, axis=1, count=rule_matrix.shape[1] + 1
    ).T.astype(bool)
    sample_weights = counts / counts.sum()
    rows_by_coef = [np.arange(len(sample_weights)), *map(np.flatnonzero, columns)]
    coefs = np.zeros(len(rows_by_coef))
    margins = np.full(len(sample_weights), prior)
    coefs[0] = prior
    for step in range(_LASSO_STEPS):
        # Update only the active set (non-zero coefficients), with a full pass every tenth step.
        for j in range(len(rows_by_coef)) if step % 10 == 0 else np.flatnonzero(coefs):
            rows = rows_by_coef[j]
            probs = sigmoid(margins[rows])
            neg_gradient = sample_weights[rows] @ (targets[rows] - probs)
            hessian = sample_weights[rows] @ (probs * (1 - probs)) + l1_penalty
            unpenalised = coefs[j] + neg_gradient / hessian
            thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - (j > 0) * l1_penalty / hessian, 0
            )
            delta = np.clip(thresholded - coefs[j], -1, 1)
            coefs[j] += delta
            margins[rows] += delta
    return float(coefs[0]), coefs[1:]
