"""Gated attention network for multiple instance learning, trained on bag-level labels.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018. A batch is
represented as a matrix with one row per instance, plus an array of bag sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfgauge.llm import arrays

_EMBEDDING, _ATTENTION = 32, 16
_STEPS, _BAGS_PER_STEP = 1500, 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02
# Adam decay rates (beta1, beta2) for the first and second moment estimates.
_MOMENTUM, _SMOOTHING = 0.9, 0.999


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance, the last two per bag."""

    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """An instance encoder followed by gated attention pooling and a logistic output layer."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, num_features: int, prior: float, seed: int = 0
    ) -> "AttentionNetwork":
        """Initialize a network that predicts ``prior`` for every bag."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            {
                "encoder": init_weights(num_features, _EMBEDDING),
                "encoder_bias": np.zeros(_EMBEDDING),
                "content": init_weights(_EMBEDDING, _ATTENTION),
                "gate": init_weights(_EMBEDDING, _ATTENTION),
                "attention": init_weights(_ATTENTION),
                "output": np.zeros(_EMBEDDING),
                "output_bias": np.log([prior / (1 - prior)]),
            }
        )

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        w = self.weights
        bag_starts = arrays.counts_to_offsets(bag_sizes)[:-1]
        embedded = np.tanh(instances @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(embedded @ w["content"])
        gate = _sigmoid(embedded @ w["gate"])
        energy = (content * gate) @ w["attention"]
        attention = np.exp(
            energy - np.repeat(np.maximum.reduceat(energy, bag_starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * embedded, bag_starts)
        score = _sigmoid(pooled @ w["output"] + w["output_bias"])
        return Activations(embedded, content, gate, attention, pooled, score)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean bag-level cross-entropy loss, keyed by weight name."""
        w = self.weights
        activations = self.forward(instances, bag_sizes)
        d_logit = (activations.score - labels) / len(labels)
        d_pooled = np.repeat(d_logit, bag_sizes)[:, None] * w["output"]
        deviation = activations.embedded - np.repeat(
            activations.pooled, bag_sizes, axis=0
        )
        d_energy = activations.attention * (d_pooled * deviation).sum(axis=1)
        d_gated = d_energy[:, None] * w["attention"]
        d_content = d_gated * activations.gate * (1 - activations.content**2)
        d_gate = (
            d_gated * activations.content * activations.gate * (1 - activations.gate)
        )
        d_embedded = activations.attention[:, None] * d_pooled
        d_embedded += d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encoded = d_embedded * (1 - activations.embedded**2)
        return {
            "encoder": instances.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": activations.embedded.T @ d_content,
            "gate": activations.embedded.T @ d_gate,
            "attention": (activations.content * activations.gate).T @ d_energy,
            "output": activations.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def train(
        self, bags: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0
    ) -> None:
        """Fit the weights in place using AdamW on random mini-batches of bags."""
        rng = np.random.default_rng(seed)
        first_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step in range(1, _STEPS + 1):
            batch_idx = rng.integers(len(bags), size=_BAGS_PER_STEP)
            instances = np.concatenate([bags[i] for i in batch_idx], dtype=float)
            bag_sizes = np.array([len(bags[i]) for i in batch_idx])
            lr = _LEARNING_RATE * (1 - (step - 1) / _STEPS)
            for name, gradient in self.gradients(
                instances, bag_sizes, labels[batch_idx]
            ).items():
                first_moments[name] += (1 - _MOMENTUM) * (
                    gradient - first_moments[name]
                )
                second_moments[name] += (1 - _SMOOTHING) * (
                    gradient**2 - second_moments[name]
                )
                m_hat = first_moments[name] / (1 - _MOMENTUM**step)
                denom = np.sqrt(second_moments[name] / (1 - _SMOOTHING**step)) + 1e-8
                self.weights[name] -= lr * (
                    m_hat / denom + _WEIGHT_DECAY * self.weights[name]
                )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
