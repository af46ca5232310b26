"""Broadcast a join side only after its size has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows.

    Larger inputs are returned unhinted, so the planner shuffles them (or
    broadcasts them anyway if its own size estimate is small enough).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_all_if_small(frames: Sequence[DataFrame], max_rows: int) -> list[DataFrame]:
    """:func:`broadcast_if_small` for several inputs, counting them all in one job."""
    if not frames:
        return []
    tagged = [df.limit(max_rows + 1).select(F.lit(i).alias("_i")) for i, df in enumerate(frames)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    counts = {r["_i"]: r["n"] for r in union.groupBy("_i").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(df) if counts.get(i, 0) <= max_rows else df for i, df in enumerate(frames)]
