"""A factorization machine over sparse rows (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent vector, and each pair of features in a row contributes the
inner product of their vectors. ``parameters[0]`` holds the weights and ``parameters[1:]`` the vectors.
"""

import math
from dataclasses import dataclass

import numpy as np

from tallymill.llm.workers import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Above these magnitudes, regularization decays for weights and levels off for latent vectors.
_WEIGHT_SATURATION = 0.3
_VECTOR_NORM_SATURATION = 0.1
# A feature that occurs in this many rows gets half as much noise as the most frequent features.
_NOISE_HALF_SATURATION_ROWS = 200
_INITIAL_SQUARED_GRADIENTS = [[0.3], [1.0]]


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with no empty rows. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray, power: int = 1) -> np.ndarray:
        """Multiply the matrix, with its values raised to ``power``, by each row of ``dense``."""
        products = dense.take(self.columns, axis=-1) * self.values**power
        return np.add.reduceat(products, self.bounds[:-1], axis=-1)

    def logits(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit (linear plus pairwise terms) and its latent vector sum, in linear time."""
        sums = self.times(parameters)
        self_interactions = self.times(np.square(parameters[1:]).sum(axis=0), power=2)
        return (
            sums[0] + (np.square(sums[1:]).sum(axis=0) - self_interactions) / 2,
            sums[1:],
        )


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters.

    Features far outnumber rows, so every parameter is regularized towards zero against the summed log
    loss. The strength is ``penalty`` plus ``deviations`` times the gradient a feature would get by chance.
    Latent vectors get only ``factor_share`` of that, plus a term for the noise in their own gradient, which
    is small while they are small. An interaction can therefore be learned even if neither feature is
    predictive alone. ``shaking`` scales the noise added to the latent vectors during training.
    """

    factors: int = 4
    steps: int = 300
    batch_rows: int = 256
    weight_rate: float = 1.0
    factor_rate: float = 0.08
    penalty: float = 0.3
    deviations: float = 1.25
    factor_share: float = 0.05
    shaking: float = 0.04


def fit(
    features: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    config: FitConfig,
) -> tuple[float, np.ndarray]:
    """Train with proximal AdaGrad on seeded mini-batches and return the bias and the feature parameters."""
    rng = np.random.default_rng(0)
    feature_counts = np.bincount(features.columns)
    sample_weights = sample_weights / sample_weights.mean()
    base_rate = (sample_weights @ labels + 0.5) / (len(labels) + 1)
    null_grad_std = np.sqrt(
        base_rate
        * (1 - base_rate)
        * np.bincount(features.columns, np.square(features.values))
    )
    penalties = (config.penalty + config.deviations * null_grad_std).astype(np.float32)
    batch_indices = np.array_split(
        rng.permutation(len(labels)), math.ceil(len(labels) / config.batch_rows)
    )
    batches = [
        _Batch(features, row_indices, feature_counts) for row_indices in batch_indices
    ]

    bias = math.log(base_rate / (1 - base_rate))
    bias_sq_grad = _INITIAL_SQUARED_GRADIENTS[0][0]
    parameters = np.zeros((1 + config.factors, len(feature_counts)), np.float32)
    sq_grads = np.tile(np.float32(_INITIAL_SQUARED_GRADIENTS), len(feature_counts))
    variances = np.zeros(len(feature_counts), np.float32)
    for step in range(config.steps):
        batch = batches[step % len(batches)]
        progress = step / config.steps
        cols = batch.columns
        batch_params = parameters.take(batch.columns, axis=1)
        # All-zero latent vectors have zero gradient, so add noise for the first two thirds of the steps.
        noisy_params = batch_params.copy()
        noise_scale = config.shaking * max(0, 1 - 1.5 * progress)
        noisy_params[1:] += (2 * rng.random(batch_params[1:].shape, np.float32) - 1) * (
            noise_scale * batch.commonness
        )

        logits, factor_sums = batch.by_row.logits(noisy_params)
        errors = (
            (sigmoid(bias + logits) - labels[batch.rows]) * sample_weights[batch.rows]
        ).astype(np.float32)
        grads, variance = batch.slopes(noisy_params, errors, factor_sums)
        variances[cols] = variance = variance + variances[cols] * (1 - batch.shares)
        sq_grads[:, cols] = batch_sq_grads = sq_grads.take(cols, axis=1) + [
            grads[0] ** 2,
            np.square(grads[1:]).sum(axis=0),
        ]
        bias_sq_grad += errors.sum() ** 2

        learning_rates = min(1, 2 - 2 * progress) * np.float32(
            [[config.weight_rate], [config.factor_rate]]
        )
        weight_rate, factor_rate = learning_rates / np.sqrt(batch_sq_grads)
        bias -= learning_rates[0, 0] * errors.sum() / math.sqrt(bias_sq_grad)
        factor_norms = np.linalg.norm(batch_params[1:], axis=0)
        weight_penalty = penalties[cols] / (
            1 + np.abs(batch_params[0]) / _WEIGHT_SATURATION
        )
        factor_penalty = (
            penalties[cols]
            * config.factor_share
            * factor_norms
            / (factor_norms + _VECTOR_NORM_SATURATION)
        )
        factor_penalty += config.deviations * np.sqrt(variance)
        parameters[:1, cols] = _shrink_vectors(
            batch_params[:1] - weight_rate * grads[:1],
            weight_rate * batch.shares * weight_penalty,
        )
        parameters[1:, cols] = _shrink_vectors(
            batch_params[1:] - factor_rate * grads[1:],
            factor_rate * batch.shares * factor_penalty,
        )
    return float(bias), parameters


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class _Batch:
    """A mini-batch restricted to the feature ``columns`` that its rows use.

    ``shares`` is the fraction of each feature's occurrences that fall in this batch.
    """

    def __init__(
        self, features: SparseRows, row_indices: np.ndarray, feature_counts: np.ndarray
    ):
        lengths = np.diff(features.bounds)[row_indices]
        entries = concat_ranges(features.bounds[row_indices], lengths)
        self.columns, local_cols, batch_counts = np.unique(
            features.columns[entries], return_inverse=True, return_counts=True
        )
        self.rows, self.shares = row_indices, (
            batch_counts / feature_counts[self.columns]
        ).astype(np.float32)
        self.commonness = (
            feature_counts[self.columns]
            / (feature_counts[self.columns] + _NOISE_HALF_SATURATION_ROWS)
        ).astype(np.float32)
        self.by_row = SparseRows(
            lengths_to_offsets(lengths),
            local_cols.astype(np.int32),
            features.values[entries],
        )
        order = np.argsort(local_cols, kind="stable")
        entry_rows = offsets_to_segment_ids(self.by_row.bounds)[order].astype(np.int32)
        self._by_column = SparseRows(
            lengths_to_offsets(batch_counts), entry_rows, self.by_row.values[order]
        )

    def slopes(
        self, parameters: np.ndarray, errors: np.ndarray, factor_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradients and, per latent vector, the sum of squared row contributions to its gradient."""
        grads = self._by_column.times(np.vstack([errors, errors * factor_sums]))
        self_term, variance = self._by_column.times(
            np.stack([errors, errors**2 * np.square(factor_sums).sum(axis=0)]), power=2
        )
        grads[1:] -= parameters[1:] * self_term
        return grads, variance


def _shrink_vectors(vectors: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=0)
    return vectors * np.divide(
        norms - threshold, norms, out=np.zeros_like(norms), where=norms > threshold
    )
