"""Positive-unlabelled (PU) learning of a linear classifier (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The negative-class risk cannot be observed directly. It is estimated as the risk of classifying all unlabelled examples
as negative, minus the contribution of the positives among them, whose proportion is the class prior. A flexible model
can drive this estimate below zero by overfitting the positives, so it is clipped at zero, and any step where it is
negative performs gradient ascent instead of descent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05

# Initial value and prior mean of each coefficient, so features indicate the positive class by default. Starting from
# 0 would not work, because the sigmoid loss saturates where a positive example scores near 0.
_PRIOR_SLOPE = 5.0

# Decay rates of the Adam optimiser's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _MEMORY = 0.9, 0.999
_MIN_SCALE = 1e-12


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``count`` rows in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's sigmoid score, from 0 to 1. The last element of ``weights`` is the intercept."""
        margins = (
            np.bincount(self.rows, self.values * weights[self.columns], self.count)
            + weights[-1]
        )
        return (1 + np.tanh(margins / 2)) / 2

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss with all rows labelled negative) and its gradient."""
        scores = self.scores(weights)
        margin_gradients = scores * (1 - scores) / self.count
        gradient = np.bincount(
            self.columns, self.values * margin_gradients[self.rows], len(weights) - 1
        )
        return scores.mean(), np.append(gradient, margin_gradients.sum())


def fit_non_negative(
    positive: SparseMatrix,
    unlabelled: SparseMatrix,
    n_features: int,
    prior: float,
    penalty: float,
) -> np.ndarray:
    """Return the weights, intercept last, that minimise the non-negative PU risk. Coefficients are clipped at 0.

    L2 regularisation: each unit of squared distance from ``_PRIOR_SLOPE`` costs ``penalty`` / 2 false negatives.
    """
    weights = np.append(np.full(n_features, _PRIOR_SLOPE), np.log(prior / (1 - prior)))
    penalties = np.append(np.full(n_features, penalty * prior / positive.count), 0)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        positive_mean, positive_gradient = positive.mean_score(weights)
        unlabelled_mean, unlabelled_gradient = unlabelled.mean_score(weights)
        negative_gradient = unlabelled_gradient - prior * positive_gradient
        is_risk_non_negative = unlabelled_mean >= prior * positive_mean
        gradient = (
            negative_gradient - prior * positive_gradient
            if is_risk_non_negative
            else -negative_gradient
        )
        gradient += penalties * (weights - _PRIOR_SLOPE)
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _MEMORY**step)) + _MIN_SCALE
        weights -= _LEARNING_RATE * first_moment / (1 - _MOMENTUM**step) / denominator
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
