"""Reduce repeated deliveries to the rows later jobs should see.

Both reductions are one hash-partitioned aggregate on the key, with partial
aggregation on the map side, so a key that repeats heavily sends at most one
row per map task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_deliveries(df: DataFrame, keys: Sequence[str] = ("review_id", "ingested_at")) -> DataFrame:
    """One row per delivery key; rows equal in the key are exact repeats."""
    return df.dropDuplicates(list(keys))


def latest_per_key(
    df: DataFrame,
    key: str = "review_id",
    order_col: str = "ingested_at",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """The row with the greatest ``order_col`` for every ``key``; columns kept in order.

    ``tie_break`` columns decide between rows equal in ``order_col`` (greatest
    wins); without them, such rows must be identical.
    """
    cols = df.columns
    rest = [c for c in cols if c != key]
    order = F.struct(F.col(order_col), *[F.col(c) for c in tie_break])
    latest = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_row"))
    return latest.select(key, *[F.col("_row")[c].alias(c) for c in rest]).select(*cols)


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Each review_id's latest delivery, all columns unchanged."""
    return latest_per_key(reviews, "review_id", "ingested_at")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Each logged request once; a request_id logged twice carries identical rows."""
    return requests.dropDuplicates(["request_id"])
