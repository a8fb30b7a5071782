"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 48
_TRAINING_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_FOLDS = 3

# The L2 penalty is this value divided by the row count, so small datasets are regularized more.
_PRIOR = 1.0


@dataclass(frozen=True)
class Network:
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.output_weights + self.output_bias

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, targets: np.ndarray) -> Network:
    """Fit on all rows, then calibrate the temperature on out-of-fold logits.

    With no training rows, every predicted probability is 0.5.
    """
    network = _train(features, targets)
    if len(targets) < _FOLDS:
        return network
    oof_logits = np.empty(len(targets))
    for fold in range(_FOLDS):
        holdout = np.arange(len(targets)) % _FOLDS == fold
        oof_logits[holdout] = _train(features[~holdout], targets[~holdout]).logits(
            features[holdout]
        )
    return replace(network, temperature=fit_temperature(oof_logits, targets))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss (Guo et al., ICML 2017).

    Labels get add-one smoothing so that a perfectly classified sample doesn't cause overconfidence.
    """
    smoothed = (targets * len(targets) + 1) / (len(targets) + 2)
    grid = np.geomspace(1 / 8, 8, 121)
    scaled = logits / grid[:, None]
    return float(
        grid[np.argmin((np.logaddexp(0, scaled) - smoothed * scaled).sum(axis=1))]
    )


def _train(features: np.ndarray, targets: np.ndarray) -> Network:
    """Minimize log loss with mini-batch Adam."""
    rng, (num_rows, num_features) = np.random.default_rng(0), features.shape
    params = [
        rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    network = Network(*params)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1 if num_rows else 0):
        batch = rng.choice(num_rows, min(_BATCH_SIZE, num_rows), replace=False)
        grads = _compute_gradients(
            network, features[batch], targets[batch], _PRIOR / num_rows
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def _compute_gradients(
    network: Network, features: np.ndarray, targets: np.ndarray, weight_decay: float
) -> list[np.ndarray]:
    hidden = network.hidden(features)
    probabilities = _sigmoid(hidden @ network.output_weights + network.output_bias)
    errors = (probabilities - targets) / len(targets)
    hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
    return [
        features.T @ hidden_errors + weight_decay * network.hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + weight_decay * network.output_weights,
        errors.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
