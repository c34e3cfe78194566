"""Shared utilities for this package's small classifiers: bounded sampling, an optimizer and a softmax network."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, limit: int, *key_cols: Column | str, n_rows: int | None = None
) -> DataFrame:
    """Sample the ``limit`` rows with the lowest hash of ``key_cols``, independent of partitioning.

    Rows are pre-filtered with a loose threshold, so that the final merge receives about twice the limit
    in total, rather than ``limit`` rows from every partition.
    """
    sample_hash = uniform_hash(*key_cols, F.lit("sample"))
    n_rows = df.count() if n_rows is None else n_rows
    return (
        df.filter(sample_hash < (2 * limit + 100) / max(n_rows, 1))
        .orderBy(sample_hash)
        .limit(limit)
    )


def minibatches(
    n_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` batches of row indices, reshuffling the rows every epoch."""
    indices = np.empty(0, np.int64)
    for _ in range(steps):
        if len(indices) < batch_size:
            indices = np.concatenate([indices, rng.permutation(n_rows)])
        batch = indices[:batch_size]
        indices = indices[batch_size:]
        yield batch


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float) -> None:
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr_scale: float = 1.0) -> None:
        self._steps += 1
        step_size = (
            lr_scale
            * self._rate
            * (1 - 0.999**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SoftmaxNetwork:
    """Feedforward network with optional ReLU hidden layers and a softmax output."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return softmax(self.logits(features).astype(np.float64))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def _layers(self, features: np.ndarray) -> list[np.ndarray]:
        activations = [features]
        for weight, bias in zip(self.weights[:-1], self.biases):
            activations.append(np.maximum(activations[-1] @ weight + bias, 0))
        return [*activations, activations[-1] @ self.weights[-1] + self.biases[-1]]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        hidden: Sequence[int],
        steps: int,
        rate: float,
        seed: int = 0,
    ) -> SoftmaxNetwork:
        """Train a network with cross-entropy loss. Each row of ``targets`` is a probability distribution."""
        rng = np.random.default_rng(seed)
        widths = [features.shape[1], *hidden, targets.shape[1]]
        network = cls(
            [
                rng.normal(0, n_in**-0.5, (n_in, n_out)).astype(np.float32)
                for n_in, n_out in zip(widths, widths[1:])
            ],
            [np.zeros(width, np.float32) for width in widths[1:]],
        )
        optimizer = Adam(
            [
                param
                for layer in zip(network.weights, network.biases)
                for param in layer
            ],
            rate,
        )
        for batch in minibatches(len(features), 256, steps, rng):
            *inputs, logits = network._layers(features[batch])
            delta = ((softmax(logits) - targets[batch]) / len(batch)).astype(np.float32)
            gradients = []
            for layer_input, weight in zip(reversed(inputs), reversed(network.weights)):
                gradients = [layer_input.T @ delta, delta.sum(axis=0), *gradients]
                if layer_input is not inputs[0]:
                    delta = (delta @ weight.T) * (layer_input > 0)
            optimizer.step(gradients)
        return network
