"""Logistic regression for positive-unlabelled (PU) learning.

Uses the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017) and the best-bin class prior
estimator of Garg, Wu, Smola, Balakrishnan and Lipton (2021). Both need only sums over the examples, which the
caller computes wherever the data is stored.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from orderloom.llm.arrays import sigmoid

# Computes an additive statistic from the features of a batch of known positives and unlabelled examples.
BatchStatistic = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Sums a batch statistic over the whole dataset.
Aggregator = Callable[[BatchStatistic], np.ndarray]

L2_PENALTY = 1e-3
MAX_PASSES = 200

_TOLERANCE = 1e-5
_ALTERNATIONS = 2
_SCORE_BINS = np.linspace(-10, 10, 1001)
_CONFIDENCE = 0.1


def estimate_prior(aggregate: Aggregator, weights: np.ndarray) -> float:
    """Estimate the fraction of positives among all examples, given weights that rank positives first.

    Only positives score above a high enough threshold, so the prior is the fraction of all examples above it divided
    by the fraction of known positives above it. The threshold is chosen to minimise the ratio's upper confidence
    bound. The bound widens with the number of weights, since they may have been fitted on the same examples.
    """

    def compute_histograms(known: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
        bins = (
            np.searchsorted(_SCORE_BINS, -features @ weights)
            for features in (known, unlabelled)
        )
        return np.stack(
            [np.bincount(bin_ids, minlength=len(_SCORE_BINS) + 1) for bin_ids in bins]
        )

    counts_above = np.cumsum(aggregate(compute_histograms), axis=1)
    sizes = counts_above[:, -1:]
    known_rate, overall_rate = (counts_above / sizes)[:, counts_above[0] > 0]
    margin = np.sqrt(
        (len(weights) * np.log(2 * sizes) + np.log(4 / _CONFIDENCE)) / (2 * sizes)
    ).sum()
    return float(
        (overall_rate / known_rate)[np.argmin((overall_rate + margin) / known_rate)]
    )


def fit_ranking_weights(
    aggregate: Aggregator, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit weights that rank positives first, without a known class prior.

    The initial model only separates known positives from unlabelled examples. It is biased towards the known ones, so
    it underestimates the prior, and a model with too low a prior rejects atypical positives. Alternating between
    prior estimation and refitting corrects this.
    """
    weights = _minimise(aggregate, initial_weights, np.array([[1, 0, 1], [0, 0, 0]]))
    for _ in range(_ALTERNATIONS):
        weights = minimise_risk(aggregate, estimate_prior(aggregate, weights), weights)
    return weights


def minimise_risk(
    aggregate: Aggregator, prior: float, initial_weights: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise ``prior * P+ + max(0, U- - prior * P-)`` plus an L2 penalty.

    P+ and P- are the mean losses of the known positives when labelled positive and negative, and U- is the mean loss of
    all examples when labelled negative. The difference is an unbiased estimate of the loss on true negatives, so a
    value below zero indicates overfitting.
    """
    return _minimise(
        aggregate, initial_weights, np.array([[prior, 0, 0], [0, -prior, 1]])
    )


def _minimise(
    aggregate: Aggregator, weights: np.ndarray, loss_coefs: np.ndarray
) -> np.ndarray:
    """Minimise ``unclipped + max(0, clipped)`` with Newton's method.

    The rows of ``loss_coefs`` define the two terms as linear combinations of P+, P- and U-.
    """
    best_risk = np.inf
    step = np.zeros_like(weights)
    expected_gain = np.inf
    for _ in range(MAX_PASSES):
        candidate = weights + step
        sums = aggregate(partial(_loss_sums, candidate))
        unclipped, clipped = np.tensordot(loss_coefs, sums / sums[:, :1, -1:], axes=1)
        unclipped += L2_PENALTY * _pack_loss_terms(
            candidate @ candidate / 2, candidate, np.eye(len(candidate))
        )
        risk = unclipped[0, 0] + max(clipped[0, 0], 0)
        if risk < best_risk:
            best_risk = risk
            weights = candidate
            step = _newton_step(unclipped, clipped)
            expected_gain = (
                risk
                - _approximate_loss(unclipped, step)
                - max(_approximate_loss(clipped, step), 0)
            )
        else:
            step, expected_gain = step / 2, expected_gain / 2
        if expected_gain < _TOLERANCE:
            return weights
    raise ArithmeticError(f"the risk still fell after {MAX_PASSES} passes")


def _newton_step(unclipped: np.ndarray, clipped: np.ndarray) -> np.ndarray:
    """Return the Newton step, bisecting for the multiplier in [0, 1] that brings the clipped term closest to zero."""
    low, high = 0.0, 1.0
    for _ in range(30):
        multiplier = (low + high) / 2
        combined = unclipped + multiplier * clipped
        step = -np.linalg.solve(combined[1:, 1:], combined[1:, 0])
        low, high = (
            (multiplier, high)
            if _approximate_loss(clipped, step) > 0
            else (low, multiplier)
        )
    return step


def _loss_sums(
    weights: np.ndarray, known: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    sums = []
    for features in (-known, known, unlabelled):
        margins = features @ weights
        probs = sigmoid(margins)
        hessian = (features.T * (probs * (1 - probs))) @ features
        sums.append(
            _pack_loss_terms(
                np.logaddexp(0, margins).sum(), probs @ features, hessian, len(features)
            )
        )
    return np.stack(sums)


def _pack_loss_terms(
    loss: float, gradient: np.ndarray, hessian: np.ndarray, count: int = 0
) -> np.ndarray:
    """Pack the loss, gradient, Hessian and example count into one matrix so that they can be summed together."""
    return np.block(
        [[loss, np.zeros(len(gradient) - 1), count], [gradient[:, None], hessian]]
    )


def _approximate_loss(loss_terms: np.ndarray, step: np.ndarray) -> float:
    return loss_terms[0, 0] + step @ (loss_terms[1:, 0] + loss_terms[1:, 1:] @ step / 2)
