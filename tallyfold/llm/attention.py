"""A multiple instance learning classifier that learns instance attention from bag-level labels.

Each instance is encoded by a single layer. Gated attention pools the encodings within each bag, and
the pooled vector is scored. See Ilse, Tomczak and Welling, "Attention-based deep multiple
instance learning" (2018).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyfold.llm.corpus import sizes_to_offsets
from tallyfold.llm.passages import Bags

_ENCODING_WIDTH, _ATTENTION_WIDTH = 32, 16
_BAGS_PER_STEP = 128
_LEARNING_RATE, _WEIGHT_PENALTY = 0.01, 3e-4


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Model parameters: the training feature mean and the named weights, about 30 kB in total."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    def apply(self, bags: Bags) -> Activations:
        """Run the forward pass on non-empty bags. Attention weights sum to 1 within each bag."""
        w = self.weights
        offsets = sizes_to_offsets(bags.sizes)[:-1]
        inputs = bags.features - self.centre
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = sigmoid(encoded @ w["gate"])
        energy = (content * gate) @ w["energy"]
        exp_energy = np.exp(
            energy - np.repeat(np.maximum.reduceat(energy, offsets), bags.sizes)
        )
        attention = exp_energy / np.repeat(
            np.add.reduceat(exp_energy, offsets), bags.sizes
        )
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = sigmoid(pooled @ w["score"] + w["score_bias"])
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        w, acts = self.weights, self.apply(bags)
        d_logit = (acts.scores - labels) / len(labels)
        d_weighted = np.repeat(d_logit, bags.sizes) * acts.attention
        deviation = acts.encoded - np.repeat(acts.pooled, bags.sizes, axis=0)
        d_energy = d_weighted * (deviation @ w["score"])
        d_gated = np.outer(d_energy, w["energy"])
        d_content = d_gated * acts.gate * (1 - acts.content**2)
        d_gate = d_gated * acts.content * acts.gate * (1 - acts.gate)
        d_encoded = (
            np.outer(d_weighted, w["score"])
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        ) * (1 - acts.encoded**2)
        return {
            "encoder": acts.inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": acts.encoded.T @ d_content,
            "gate": acts.encoded.T @ d_gate,
            "energy": d_energy @ (acts.content * acts.gate),
            "score": d_logit @ acts.pooled,
            "score_bias": d_logit.sum(keepdims=True),
        }


def fit_attention(bags: Bags, labels: np.ndarray, steps: int = 800) -> AttentionModel:
    """Fit a model deterministically with Adam. With no training bags, it always predicts 0.5."""
    rng = np.random.default_rng(0)
    n_features = bags.features.shape[1]

    def init_weights(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

    weights = {
        "encoder": init_weights(n_features, _ENCODING_WIDTH),
        "encoder_bias": np.zeros(_ENCODING_WIDTH, np.float32),
        "content": init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "gate": init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "energy": init_weights(_ATTENTION_WIDTH),
        "score": np.zeros(_ENCODING_WIDTH, np.float32),
        "score_bias": np.zeros(1, np.float32),
    }
    if not len(labels):
        return AttentionModel(np.zeros(n_features, np.float32), weights)

    model = AttentionModel(bags.features.mean(axis=0, dtype=np.float32), weights)
    momentum = {name: np.zeros_like(value) for name, value in weights.items()}
    variance = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=min(_BAGS_PER_STEP, len(labels)))
        lr = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = model.gradients(
            bags.take(batch_idx), labels[batch_idx].astype(np.float32)
        )
        for name, gradient in gradients.items():
            gradient += _WEIGHT_PENALTY * weights[name]
            momentum[name] += 0.1 * (gradient - momentum[name])
            variance[name] += 0.01 * (gradient**2 - variance[name])
            weights[name] -= lr * momentum[name] / (np.sqrt(variance[name]) + 1e-8)
    return model


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
