"""Fit and calibrate a multinomial logistic regression on sparse binary features."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

FOLDS = 3

_STEPS, _LEARNING_RATE, _PENALTY = 150, 0.5, 2e-5
# Feature dropout rate for an augmented copy of each example, which simulates edited text.
_DROPOUT = 0.15
_TEMPERATURES = np.geomspace(0.25, 4, 25)
_OFFSETS = np.linspace(-3, 3, 25)


class Example(NamedTuple):
    """A training example. ``fold`` is its validation fold, or -1 if it is never held out."""

    features: Sequence[int]
    label: int
    fold: int
    weight: float


def fit_calibrated(
    examples: Sequence[Example], n_features: int, n_classes: int, unknown_class: int
) -> np.ndarray:
    """Fit calibrated weights: a column per class, a row per feature and a final row of intercepts.

    Cross-validation produces out-of-fold logits, on which a temperature and a logit offset for
    ``unknown_class`` are selected by maximum likelihood. Both are then applied to the weights of
    a model fitted on all examples.
    """
    inputs = np.zeros((len(examples), n_features + 1), np.float32)
    for row, example in enumerate(examples):
        inputs[row, [*example.features, n_features]] = 1
    _, labels, folds, sample_weights = (
        list(column) for column in zip(*examples, strict=True)
    )
    labels, folds, sample_weights = (
        np.array(labels),
        np.array(folds),
        np.float32(sample_weights),
    )

    logits = np.zeros((len(examples), n_classes))
    for fold in range(FOLDS):
        is_train = folds != fold
        logits[~is_train] = inputs[~is_train] @ _fit(
            inputs[is_train], labels[is_train], sample_weights[is_train], n_classes
        )
    held_out = np.flatnonzero(folds >= 0)
    is_unknown = np.arange(n_classes) == unknown_class

    def negative_log_likelihood(params: tuple[float, float]) -> float:
        probs = _softmax(logits[held_out] / params[0] + params[1] * is_unknown)
        true_class_probs = probs[np.arange(len(held_out)), labels[held_out]]
        return -sample_weights[held_out] @ np.log(true_class_probs + 1e-12)

    temperature, offset = min(
        product(_TEMPERATURES, _OFFSETS), key=negative_log_likelihood
    )
    calibrated_weights = _fit(inputs, labels, sample_weights, n_classes) / temperature
    calibrated_weights[-1, unknown_class] += offset
    return calibrated_weights


def _fit(
    inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, n_classes: int
) -> np.ndarray:
    """Minimise the weighted cross-entropy with an L2 penalty, using AdaGrad."""
    keep_mask = np.random.default_rng(0).random(inputs.shape, np.float32) >= _DROPOUT
    keep_mask[:, -1] = True
    inputs = np.concatenate([inputs, inputs * keep_mask])
    targets = np.eye(n_classes, dtype=np.float32)[np.tile(labels, 2)]
    normalized_weights = np.tile(sample_weights, 2)[:, None] / (
        2 * sample_weights.sum()
    )
    coefs = np.zeros((inputs.shape[1], n_classes), np.float32)
    squared_gradient_sum = np.full_like(coefs, 1e-7)
    for _ in range(_STEPS):
        gradient = (
            inputs.T @ (normalized_weights * (_softmax(inputs @ coefs) - targets))
            + _PENALTY * coefs
        )
        squared_gradient_sum += gradient**2
        coefs -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return coefs


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
