"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., ICML 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 2000
_BATCH = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Every nth example of each class is held out from training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)


@dataclass(frozen=True)
class Network:
    """A binary classifier with centred and scaled inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    scale: float
    parameters: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return _forward(self.parameters, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on 80% of the examples and calibrate on the rest.

    If either class is missing, the network always predicts the smoothed positive rate, or 0.5 with no examples.
    """
    n_features = features.shape[1]
    if len(set(labels)) < 2:
        log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        return Network(
            np.zeros(n_features),
            1.0,
            (np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), log_odds),
        )
    held_out = np.zeros(len(labels), bool)
    for label in (0, 1):
        held_out[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    # Use one scale for all features: scaling up low-variance features would only amplify noise.
    mean = features.mean(axis=0)
    scale = float(np.sqrt(features.var(axis=0).mean())) or 1.0
    network = Network(
        mean,
        scale,
        _train_with_adam((features[~held_out] - mean) / scale, labels[~held_out], seed),
    )
    return replace(
        network,
        temperature=best_temperature(
            network.logits(features[held_out]), labels[held_out]
        ),
    )


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy.

    Label smoothing prevents overconfidence when every example is classified correctly.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.where(labels == 1, 1 - smoothing, smoothing)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    parameters: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = parameters
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _gradients(
    parameters: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    w1, _, w2, _ = parameters
    hidden, logits = _forward(parameters, inputs)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
    grad_w1 = inputs.T @ grad_hidden + _WEIGHT_DECAY * w1
    grad_w2 = grad_logits @ hidden + _WEIGHT_DECAY * w2
    return grad_w1, grad_hidden.sum(axis=0), grad_w2, grad_logits.sum()


def _train_with_adam(
    inputs: np.ndarray, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, ...]:
    """Minimise cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    shapes = (inputs.shape[1], _HIDDEN_UNITS), (_HIDDEN_UNITS,), (_HIDDEN_UNITS,), ()
    parameters = tuple(rng.normal(0, 0.05, shape) for shape in shapes)
    first_moments = [np.zeros(shape) for shape in shapes]
    second_moments = [np.zeros(shape) for shape in shapes]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH)
        gradients = _gradients(parameters, inputs[batch], labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
    return parameters
