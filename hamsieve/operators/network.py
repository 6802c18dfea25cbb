"""Matrix arithmetic of a dense ReLU network, applied by tasks to one batch of rows at a time.

All weights and biases lie in one flat array, so that a gradient or an average is a single array too.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from hamsieve.arrays import slices

Layers = list[tuple[np.ndarray, np.ndarray]]

# Adamax (Kingma and Ba, 2015): decay of the gradient's running mean and running peak, and the guard
# against division by zero.
ADAMAX_BETA1 = 0.9
ADAMAX_BETA2 = 0.999
EPSILON = 1e-8

_ROWS_PER_PRODUCT = 192
_PARAMETERS_PER_STEP = 2**15


def parameter_count(widths: Sequence[int]) -> int:
    return sum((n_inputs + 1) * n_units for n_inputs, n_units in pairwise(widths))


def get_layer_views(parameters: np.ndarray, widths: Sequence[int]) -> Layers:
    """Views of ``parameters``: for each layer a units-by-inputs matrix and the units' biases."""
    layers, start = [], 0
    for n_inputs, n_units in pairwise(widths):
        middle = start + n_units * n_inputs
        weights = parameters[start:middle].reshape(n_units, n_inputs)
        start = middle + n_units
        layers.append((weights, parameters[middle:start]))
    return layers


def initialize_parameters(widths: Sequence[int], seed: int) -> np.ndarray:
    """Random weights in which hidden units come in mirrored pairs (Balduzzi et al., 2017).

    One unit of each pair is active for any input. With independent draws, the last hidden layers of
    eight and four units often start with no unit active for one class, and training stalls.
    """
    random = np.random.default_rng(seed)
    parameters = np.zeros(parameter_count(widths), np.float32)
    layers = get_layer_views(parameters, widths)
    for depth, (weights, _) in enumerate(layers):
        n_units, n_inputs = weights.shape
        weights[:] = random.normal(
            0, np.sqrt((2 if depth else 1) / n_inputs), weights.shape
        )
        if depth > 0:
            weights[:, 1::2] = -weights[:, : n_inputs - 1 : 2]
        if depth < len(layers) - 1:
            weights[1::2] = -weights[: n_units - 1 : 2]
    return parameters


def _compute_activations(layers: Layers, inputs: np.ndarray) -> list[np.ndarray]:
    values = [inputs]
    for depth, (weights, biases) in enumerate(layers, start=1):
        totals = values[-1] @ weights.T
        totals += biases
        values.append(
            totals if depth == len(layers) else np.maximum(totals, 0, out=totals)
        )
    return values


def compute_logits(
    parameters: np.ndarray, widths: Sequence[int], inputs: np.ndarray
) -> np.ndarray:
    """The last layer's values for each row of ``inputs``, in double precision.

    BLAS picks its kernel, and with it the order of summation, by matrix shape. Products of one fixed
    shape give equal vectors bit-equal logits wherever they fall in a batch.
    """
    layers = get_layer_views(parameters.astype(np.float64), widths)
    logits = np.empty((len(inputs), widths[-1]))
    padded = np.zeros((_ROWS_PER_PRODUCT, widths[0]))
    for rows in slices(len(inputs), _ROWS_PER_PRODUCT):
        n_rows = rows.stop - rows.start
        padded[:n_rows] = inputs[rows]
        logits[rows] = _compute_activations(layers, padded)[-1][:n_rows]
    return logits


def backpropagate(
    layers: Layers, inputs: np.ndarray, classes: np.ndarray, gradient: Layers
) -> float:
    """Return the mean cross-entropy of a batch, and write its gradient into ``gradient``."""
    values = _compute_activations(layers, inputs)
    log_shares = values[-1] - np.logaddexp.reduce(values[-1], axis=1, keepdims=True)
    labelled = (np.arange(len(classes)), classes)
    error = np.exp(log_shares)
    error[labelled] -= 1
    error /= len(classes)
    for depth in reversed(range(len(layers))):
        weight_gradient, bias_gradient = gradient[depth]
        np.matmul(error.T, values[depth], out=weight_gradient)
        error.sum(axis=0, out=bias_gradient)
        if depth:
            error = (error @ layers[depth][0]) * (values[depth] > 0)
    return -float(log_shares[labelled].mean())


def adamax_update(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    """Apply update number ``step``, from 1, to ``state``: rows of parameters, running means and peaks."""
    rate = learning_rate / (1 - ADAMAX_BETA1**step)
    for part in slices(len(gradient), _PARAMETERS_PER_STEP):
        parameters, mean, peak = state[:, part]
        mean *= ADAMAX_BETA1
        mean += (1 - ADAMAX_BETA1) * gradient[part]
        peak *= ADAMAX_BETA2
        np.maximum(peak, np.abs(gradient[part]) + EPSILON, out=peak)
        parameters -= rate * mean / peak


def initialize_adamax_state(parameters: np.ndarray) -> np.ndarray:
    """The Adamax state before the first update."""
    return np.stack([parameters, np.zeros_like(parameters), np.zeros_like(parameters)])
