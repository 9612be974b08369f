"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

``P(grade > k) = sigmoid(dot(weights, features) - thresholds[k])``: all grades share the weights,
and the thresholds are increasing.
"""

from typing import NamedTuple

import numpy as np

_NUM_STEPS = 600
_INITIAL_LEARNING_RATE = 0.3
_MOMENTUM, _MEMORY = 0.9, 0.99


class SparseRows(NamedTuple):
    """Sparse matrix with ``count`` rows in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


class OrdinalModel(NamedTuple):
    """Model with one weight per feature and one threshold between each pair of adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` per row and threshold. Each row sums to its expected grade."""
        margins = features.times(self.weights)[:, None] - self.thresholds
        return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_ordinal(
    features: SparseRows, num_features: int, grades: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit grades 0, 1, ... by maximum likelihood, with an L1 ``penalty`` on the weights.

    Uses Adam with soft thresholding. The gaps between thresholds are learned in log space to keep
    them ordered. If no grade is above 0, the model has no thresholds.
    """
    cum_counts = np.cumsum(np.bincount(grades, minlength=1) + 0.5)
    init_thresholds = np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1]))
    params = np.concatenate(
        [np.zeros(num_features), init_thresholds[:1], np.log(np.diff(init_thresholds))]
    )
    if not len(init_thresholds):
        return _params_to_model(params, num_features)

    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _NUM_STEPS + 1):
        gradient = _compute_gradient(params, features, num_features, grades)
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        step_size = (
            _INITIAL_LEARNING_RATE
            * (1 - step / _NUM_STEPS)
            / np.sqrt(second_moment / (1 - _MEMORY**step) + 1e-4)
        )
        params -= step_size * first_moment / (1 - _MOMENTUM**step)
        magnitudes = np.maximum(
            np.abs(params[:num_features]) - penalty * step_size[:num_features], 0
        )
        params[:num_features] = np.copysign(magnitudes, params[:num_features])
    return _params_to_model(params, num_features)


def _params_to_model(params: np.ndarray, num_features: int) -> OrdinalModel:
    first_threshold = params[num_features : num_features + 1]
    log_gaps = params[num_features + 1 :]
    return OrdinalModel(
        params[:num_features], np.cumsum(np.append(first_threshold, np.exp(log_gaps)))
    )


def _compute_gradient(
    params: np.ndarray, features: SparseRows, num_features: int, grades: np.ndarray
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood.

    The probability of grade ``k`` is ``P(grade > k - 1) - P(grade > k)``.
    """
    model = _params_to_model(params, num_features)
    exceedance = np.pad(
        model.exceedance(features), [(0, 0), (1, 1)], constant_values=[(0, 0), (1, 0)]
    )
    rows = np.arange(len(grades))
    num_grades = len(model.thresholds) + 1
    lower = exceedance[rows, grades]
    upper = exceedance[rows, grades + 1]
    likelihood = np.maximum(lower - upper, 1e-12)
    lower_term = lower * (1 - lower) / likelihood
    upper_term = upper * (1 - upper) / likelihood

    score_grad = upper_term - lower_term
    weight_grad = np.bincount(
        features.columns, features.values * score_grad[features.rows], num_features
    )
    threshold_grad = (
        np.bincount(grades, lower_term, num_grades)[1:]
        - np.bincount(grades, upper_term, num_grades)[:-1]
    )
    gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
        1, np.diff(model.thresholds)
    )
    return np.append(weight_grad, gap_grad)
