"""A second-order factorization machine for binary features (Rendle, ICDM 2010).

Each feature has a linear weight and a short vector of latent factors. Each pair of co-occurring features adds
the dot product of their vectors to the log-odds, which lets the model learn pairwise feature interactions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np

BATCH_ROWS = 512

_STEPS = 1000
_LEARNING_RATE = 1.0
# Factors affect every pair at once, so they get a lower learning rate and stronger regularization than weights.
_FACTOR_INIT_SCALE = 0.25
# Examples with up to this many features train all of them at the full learning rate.
_FEW_FEATURES = 32


@dataclass(frozen=True)
class SparseFeatures:
    """A binary matrix of ``height`` examples by the features ``ids``, in COO format (``rows`` and ``columns``)."""

    height: int
    ids: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        return _sparse_matmul(self.rows, self.columns, self.height, values)

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        """For each feature, sum ``values`` over the examples that contain it."""
        return _sparse_matmul(self.columns, self.rows, len(self.ids), values)

    def only(self, mask: np.ndarray) -> "SparseFeatures":
        """Select columns with a boolean ``mask``."""
        entry_indices = np.flatnonzero(mask[self.columns])
        column_map = np.cumsum(mask) - 1
        return SparseFeatures(
            self.height,
            self.ids[mask],
            self.rows[entry_indices],
            column_map[self.columns[entry_indices]],
        )


@dataclass(frozen=True)
class SparseBatch:
    """A labeled mini-batch in compressed column form: feature ``ids[i]`` occurs in the next ``counts[i]`` ``rows``."""

    labels: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    def features(self) -> SparseFeatures:
        """Return the batch's feature matrix."""
        columns = np.repeat(np.arange(len(self.ids)), self.counts)
        return SparseFeatures(
            len(self.labels), self.ids, self.rows.astype(np.intp), columns
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a ``bias``, plus one entry in ``weights`` and one row in ``factors`` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray | SparseFeatures) -> np.ndarray:
        """Predict the positive-class probability for each row of a binary feature matrix."""
        return _predict_probabilities(
            features,
            self.bias,
            self.weights,
            _squares(self.factors),
            features @ self.factors,
        )

    def over(self, columns: np.ndarray) -> "FactorizationMachine":
        """Return the model restricted to the given feature ``columns``."""
        return FactorizationMachine(
            self.bias, self.weights[columns], self.factors[columns]
        )


def fit(
    batches: Sequence[SparseBatch], rank: int, penalty: float
) -> tuple[np.ndarray, FactorizationMachine]:
    """Minimize the total logistic loss plus ``penalty`` times the norm of each weight and factor vector.

    This group lasso penalty zeroes out parameters that do not reduce the loss enough. Each batch holds the
    features and labels of about ``BATCH_ROWS`` random examples. Training runs a fixed number of proximal
    AdaGrad steps (Duchi, Hazan and Singer, JMLR 2011), each updating only one batch's features, regardless of
    the total feature count. Returns the sorted ids of features with nonzero parameters, and the model over them.
    """
    feature_ids = np.unique_counts(
        np.concatenate([batch.ids for batch in batches])
    ).values
    batches = [
        replace(batch, ids=np.searchsorted(feature_ids, batch.ids)) for batch in batches
    ]
    num_examples = sum(len(batch.labels) for batch in batches)
    num_positives = sum(batch.labels.sum() for batch in batches)
    weight_scales, factor_scales = _compute_step_scales(
        batches, len(feature_ids), num_examples, num_positives
    )
    initial_factors = np.random.default_rng(0).standard_normal(
        (len(feature_ids), rank), np.float32
    )
    initial_factors *= 0.01 * factor_scales[:, None]
    bias = _AdagradParameters(
        np.array(
            [[np.log((num_positives + 0.5) / (num_examples - num_positives + 0.5))]]
        ),
        _LEARNING_RATE,
        0,
    )
    weights = _AdagradParameters(
        np.zeros((len(feature_ids), 1)),
        _LEARNING_RATE * weight_scales,
        penalty / num_examples,
    )
    factors = _AdagradParameters(
        initial_factors,
        _LEARNING_RATE * _FACTOR_INIT_SCALE * factor_scales,
        penalty / num_examples / _FACTOR_INIT_SCALE,
    )
    for batch in islice(cycle(batches), _STEPS):
        features = batch.features()
        batch_weights = weights.at(batch.ids)
        factor_norms = factors.lengths(batch.ids)
        interacting = features.only(factor_norms > 0)
        factor_sums = interacting @ factors.at(interacting.ids)
        predictions = _predict_probabilities(
            features,
            bias.at([0]).item(),
            batch_weights[:, 0],
            factor_norms**2,
            factor_sums,
        )
        errors = ((predictions - batch.labels) * len(batches) / num_examples)[:, None]
        weight_gradient = features.column_sums(errors)
        # Zero factors stay at zero as long as an upper bound on their gradient norm is below the penalty.
        is_active = (factor_norms > 0) | (
            features.column_sums(np.sqrt(_squares(errors * factor_sums)))
            > factors.penalty
        )
        active = features.only(is_active)
        active_factors = factors.at(active.ids)
        factors.descend(
            active.ids,
            active_factors,
            active.column_sums(errors * factor_sums)
            - weight_gradient[is_active] * active_factors,
        )
        weights.descend(batch.ids, batch_weights, weight_gradient)
        bias.descend([0], bias.at([0]), errors.sum(keepdims=True))
    all_indices = np.arange(len(feature_ids))
    selected = all_indices[
        weights.lengths(all_indices) + factors.lengths(all_indices) > 0
    ]
    return feature_ids[selected], FactorizationMachine(
        bias.at([0]).item(), weights.at(selected)[:, 0], factors.at(selected)
    )


def _predict_probabilities(
    features: np.ndarray | SparseFeatures,
    bias: float,
    weights: np.ndarray,
    squared_norms: np.ndarray,
    factor_sums: np.ndarray,
) -> np.ndarray:
    # The squared norm of a sum of vectors is twice the sum of their pairwise dot products plus their squared norms.
    log_odds = (
        features @ (weights - squared_norms / 2) + _squares(factor_sums) / 2 + bias
    )
    return np.exp(-np.logaddexp(0, -log_odds))


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _sparse_matmul(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, values: np.ndarray
) -> np.ndarray:
    """Multiply the binary matrix with ones at (``rows``, ``columns``) by the vector or matrix ``values``."""
    if values.ndim > 1:
        return np.array(
            [_sparse_matmul(rows, columns, num_rows, vector) for vector in values.T],
            np.float32,
        ).T
    return np.bincount(rows, values.astype(np.float64)[columns], num_rows)


def _compute_step_scales(
    batches: Sequence[SparseBatch],
    num_features: int,
    num_examples: int,
    num_positives: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-feature learning rate multipliers for the weights and the factors. Both are always positive.

    The updates to an example's features add up, so at the full learning rate its many rare features would
    memorize it before any interaction is learned. Features of large examples therefore get a lower rate, unless
    their information gain is significant. Factors of frequent features also keep a high rate, since such a pair
    can be predictive even when neither feature is on its own.
    """

    def log_likelihood(totals: np.ndarray, positives: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(totals, 1))
            for count in (positives, totals - positives)
        )

    feature_counts, positive_counts, example_size_sums = np.zeros((3, num_features))
    for batch in batches:
        features = batch.features()
        feature_counts[batch.ids] += batch.counts
        positive_counts[batch.ids] += features.column_sums(batch.labels)
        example_size_sums[batch.ids] += features.column_sums(np.bincount(batch.rows))
    split_log_likelihood = log_likelihood(
        feature_counts, positive_counts
    ) + log_likelihood(num_examples - feature_counts, num_positives - positive_counts)
    is_informative = split_log_likelihood - log_likelihood(
        num_examples, num_positives
    ) > np.log1p(num_features)
    scales = np.where(
        is_informative,
        1,
        np.minimum(1, _FEW_FEATURES * feature_counts / example_size_sums),
    )
    return np.sqrt(scales), np.maximum(scales**2, feature_counts / num_examples)


class _AdagradParameters:
    """A parameter matrix with per-row AdaGrad step sizes, which decay as squared gradients accumulate.

    Regularization is lazy: ``penalty`` accrues for every row at every step, but is applied only when the row is read.
    """

    def __init__(
        self, values: np.ndarray, learning_rate: np.ndarray | float, penalty: float
    ):
        self.penalty = penalty
        self._values = values.astype(np.float32, copy=False)
        self._lengths = np.sqrt(_squares(self._values))
        self._rates = np.full(len(values), learning_rate, np.float32)
        self._squares = np.full(len(values), 1e-5, np.float32)
        self._paid = np.zeros(len(values), np.float32)
        self._steps = 0

    def lengths(self, rows: Sequence[int]) -> np.ndarray:
        step_sizes = self._rates[rows] / np.sqrt(self._squares[rows])
        return np.maximum(
            self._lengths[rows]
            - step_sizes * self.penalty * (self._steps - self._paid[rows]),
            0,
        )

    def at(self, rows: Sequence[int]) -> np.ndarray:
        return (
            self._values.take(rows, axis=0)
            * (self.lengths(rows) / np.maximum(self._lengths[rows], 1e-12))[:, None]
        )

    def descend(
        self, rows: Sequence[int], values: np.ndarray, gradient: np.ndarray
    ) -> None:
        self._squares[rows] = squared_grad_sums = self._squares[rows] + _squares(
            gradient
        )
        self._values[rows] = updated = (
            values
            - (self._rates[rows] / np.sqrt(squared_grad_sums))[:, None] * gradient
        )
        self._lengths[rows], self._paid[rows] = np.sqrt(_squares(updated)), self._steps
        self._steps += 1
