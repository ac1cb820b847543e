"""Shared model training utilities: bounded deterministic sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes. The sample is deterministic under any partitioning.

    A pre-filter keeps about twice that many rows. Without it, every partition would send ``max_rows`` to a single task.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    key_hash = F.xxhash64(*keys)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(max_rows)
    )


def minimise_with_adam(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update the weights in place with Adam (Kingma and Ba, 2015), decaying the learning rate to zero.

    ``gradient_fn`` returns the next mini-batch's gradients at the current weights. They are clipped to global norm 1.
    """
    first_moment = {name: np.zeros_like(weight) for name, weight in weights.items()}
    second_moment = {name: np.zeros_like(weight) for name, weight in weights.items()}
    for step in range(1, steps + 1):
        grads = gradient_fn()
        clip_divisor = max(
            1.0, sum(float(np.square(grad).sum()) for grad in grads.values()) ** 0.5
        )
        step_size = (
            rate
            * min(1.0, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            first_moment[name] += 0.1 * (grad / clip_divisor - first_moment[name])
            second_moment[name] += 0.01 * (
                np.square(grad / clip_divisor) - second_moment[name]
            )
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
