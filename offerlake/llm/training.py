"""Shared training utilities for the small models: bounded deterministic sampling and the Adam optimizer."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct rows by hash, so the result is independent of partitioning and row order."""
    fraction = 2 * limit / max(df.count(), 1)
    normalized_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= fraction)
        .distinct()
        .orderBy(normalized_hash)
        .limit(limit)
    )


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[int], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update parameters in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(p) for p in parameters]
    second_moments = [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(step), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
