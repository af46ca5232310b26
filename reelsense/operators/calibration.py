"""Calibration of probabilities by isotonic regression: the best non-decreasing fit of labels on probabilities."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Probabilities count as equal when they are equal in this many parts of one.
PROBABILITY_UNITS = 1_000_000


def pooled_steps(counts: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbouring probabilities until each step's share of label 1 is above that of the step before.

    ``counts`` has columns units (the probability), n and positives, one row per
    probability.  Shares are compared as whole numbers, so no rounding decides.
    """
    steps: list[list[int]] = []  # low, high, n, positives, sum of units
    for units, n, positives in sorted(zip(*[counts[c].tolist() for c in ("units", "n", "positives")])):
        low, high, weighted = units, units, units * n
        while steps and steps[-1][3] * n >= positives * steps[-1][2]:
            low, _, more, more_positives, more_weighted = steps.pop()
            n, positives, weighted = n + more, positives + more_positives, weighted + more_weighted
        steps.append([low, high, n, positives, weighted])
    return pd.DataFrame({
        "step": range(1, len(steps) + 1),
        "low": [s[0] / PROBABILITY_UNITS for s in steps],
        "high": [s[1] / PROBABILITY_UNITS for s in steps],
        "n": [s[2] for s in steps],
        "mean_probability": [s[4] / s[2] / PROBABILITY_UNITS for s in steps],
        "calibrated": [s[3] / s[2] for s in steps],
    })


def calibration_steps(scored: DataFrame, by: str) -> DataFrame:
    """The calibration steps of each group of ``by``, from columns ``probability`` and ``label`` (0 or 1).

    Rows are counted per distinct probability first.  So a task that fits one
    group gets at most ``PROBABILITY_UNITS`` + 1 rows, however many were scored.
    """
    units = F.round(F.col("probability") * PROBABILITY_UNITS).cast("long")
    counts = scored.groupBy(by, units.alias("units")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("long")).alias("positives")
    )

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        steps = pooled_steps(group)
        steps.insert(0, by, key[0])
        return steps

    kind = scored.schema[by].dataType.simpleString()
    schema = f"`{by}` {kind}, step int, low double, high double, n long, mean_probability double, calibrated double"
    return counts.groupBy(by).applyInPandas(fit, schema)
