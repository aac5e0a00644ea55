"""Shared training utilities for the small models: bounded sampling and an optimizer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Parameters = dict[str, np.ndarray]


def deterministic_rand(*key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) hashed from ``key_cols``, so runs are reproducible."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("draw"), *key_cols), 11) / float(
        1 << 53
    )


def sample(df: DataFrame, rand_col: Column, limit: int, total_rows: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest ``rand_col``, a ``deterministic_rand`` value.

    ``total_rows`` is the row count of ``df``. It is used to prefilter to about twice ``limit``
    rows, because otherwise every task would send ``limit`` rows.
    """
    prefilter = rand_col < (2 * limit + 100) / max(total_rows, 1)
    return df.filter(prefilter).orderBy(rand_col).limit(limit)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to 0 over ``steps``."""

    def __init__(self, parameters: Parameters, rate: float, steps: int) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._mean = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._square = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        """Apply one optimization step, updating the parameters in place."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient**2 - self._square[name])
            first_moment = self._mean[name] / (1 - 0.9**self._done)
            second_moment = self._square[name] / (1 - 0.99**self._done)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
