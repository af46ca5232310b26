"""The dense classifier's forward pass and loss as Spark column expressions.

Weights arrive as columns (``array<array<double>>`` with row i holding the
weights from input i, and ``array<double>`` biases), so one expression scores
rows served by different model versions after a join with the registry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [EPSILON, 1 - EPSILON] before logarithms.
EPSILON = 1e-7
THRESHOLD = 0.5


def activate(z: Column, activation: Column | str) -> Column:
    act = F.lit(activation) if isinstance(activation, str) else activation
    return (
        F.when(act == "relu", F.greatest(z, F.lit(0.0)))
        .when(act == "sigmoid", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
        .when(act == "tanh", F.tanh(z))
        .otherwise(z)
    )


def dense(x: Column, weights: Column, bias: Column, activation: Column | str) -> Column:
    """act(x W + b) for one layer: unit j sums x[i] * W[i][j] over the inputs."""

    def unit(b: Column, j: Column) -> Column:
        terms = F.zip_with(x, weights, lambda xi, row: xi * F.get(row, j))
        return activate(F.aggregate(terms, b, lambda acc, t: acc + t), activation)

    return F.transform(bias, unit)


def bce(label: Column, probability: Column) -> Column:
    """Binary cross-entropy of one row with the probability clipped away from 0 and 1."""
    p = F.least(F.greatest(probability, F.lit(EPSILON)), F.lit(1.0 - EPSILON))
    y = label.cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def predicted_class(probability: Column, threshold: float = THRESHOLD) -> Column:
    """1 when the probability is strictly above the threshold, else 0."""
    return (probability > F.lit(threshold)).cast("int")
