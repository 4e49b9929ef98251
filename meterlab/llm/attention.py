"""Attention-based multiple instance classifier trained on bag-level labels only.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018)::

    h = tanh(x E + e)                                  instance encoding
    a = softmax((tanh(h V) * sigmoid(h U)) . w)        gated attention within the bag
    p = sigmoid(sum(a h) . c + b)                      probability of label 1
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from meterlab.llm import arrays

# Adam decay rates for the first and second moments, and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8
# Prevents a feature with near-zero training variance from dominating when it does vary.
_MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters."""

    n_hidden: int = 32
    n_attention: int = 16
    n_steps: int = 1000
    bags_per_step: int = 64
    learning_rate: float = 0.01
    l2_penalty: float = 0.002
    seed: int = 0


class Weights(NamedTuple):
    """Parameters ``E``, ``e``, ``V``, ``U``, ``w``, ``c`` and ``b`` from the module docstring."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, n_features: int, config: TrainingConfig, rng: np.random.Generator
    ) -> Self:
        """Initialise random hidden layers and a zero output layer, so predictions start at 0.5."""

        def init_layer(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        n_hidden = config.n_hidden
        n_attention = config.n_attention
        return cls(
            init_layer(n_features, n_hidden),
            np.zeros(n_hidden),
            init_layer(n_hidden, n_attention),
            init_layer(n_hidden, n_attention),
            init_layer(n_attention),
            np.zeros(n_hidden),
            np.zeros(1),
        )


class ForwardPass:
    """A forward pass over bags of instances delimited by ``offsets``. Bags must be non-empty."""

    def __init__(self, weights: Weights, inputs: np.ndarray, offsets: np.ndarray):
        self._weights = weights
        self._inputs = inputs
        self._bags = arrays.owners(offsets)
        self._hidden = np.tanh(inputs @ weights.encoder + weights.encoder_bias)
        self._content = np.tanh(self._hidden @ weights.content)
        self._gate = _sigmoid(self._hidden @ weights.gate)
        scores = (self._content * self._gate) @ weights.relevance
        exp_scores = np.exp(
            scores - np.maximum.reduceat(scores, offsets[:-1])[self._bags]
        )
        self.attention = (
            exp_scores / np.add.reduceat(exp_scores, offsets[:-1])[self._bags]
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._hidden, offsets[:-1]
        )
        self.chances = _sigmoid(self._pooled @ weights.output + weights.output_bias)

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss with respect to the weights."""
        weights = self._weights
        hidden = self._hidden
        content = self._content
        gate = self._gate
        grad_logit = (self.chances - labels) / len(labels)
        grad_instance = grad_logit[self._bags] * self.attention
        grad_scores = grad_instance * (
            (hidden - self._pooled[self._bags]) @ weights.output
        )
        grad_product = np.outer(grad_scores, weights.relevance)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_hidden = np.outer(grad_instance, weights.output)
        grad_hidden += grad_content @ weights.content.T + grad_gate @ weights.gate.T
        grad_encoding = grad_hidden * (1 - hidden**2)
        return Weights(
            self._inputs.T @ grad_encoding,
            grad_encoding.sum(axis=0),
            hidden.T @ grad_content,
            hidden.T @ grad_gate,
            grad_scores @ (content * gate),
            grad_logit @ self._pooled,
            grad_logit.sum(keepdims=True),
        )


@dataclass(frozen=True)
class AttentionNetwork:
    """Trained weights, with the per-feature mean and scale used to standardise inputs."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> Self:
        """Minimise L2-regularised cross-entropy with Adam. Empty input gives an untrained model."""
        rng = np.random.default_rng(config.seed)
        n_features = instances.shape[1]
        weights = Weights.initial(n_features, config, rng)
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)

        mean = instances.mean(axis=0, dtype=np.float64)
        std = np.array([feature.std(dtype=np.float64) for feature in instances.T])
        network = cls(mean, np.maximum(std, _MIN_FEATURE_SCALE), weights)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        bag_sizes = np.diff(offsets)
        for step in range(1, config.n_steps + 1):
            bag_ids = rng.choice(
                len(labels), min(len(labels), config.bags_per_step), False
            )
            batch = instances[
                arrays.concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])
            ]
            grads = network.apply(
                batch, arrays.lengths_to_offsets(bag_sizes[bag_ids])
            ).gradients(labels[bag_ids])
            step_size = config.learning_rate * (1 - (step - 1) / config.n_steps)
            step_size *= (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
            for param, grad, first_moment, second_moment in zip(
                weights, grads, first_moments, second_moments
            ):
                grad = grad + config.l2_penalty * param
                first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
        return network

    def apply(self, instances: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        """Compute each bag's probability of label 1 (``chances``) and instance ``attention``."""
        return ForwardPass(
            self.weights, (instances - self.centre) / self.spread, offsets
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
