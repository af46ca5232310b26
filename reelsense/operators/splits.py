"""Seeded folds and holdouts that need no driver-side shuffle of the rows.

A row's hash is the integer value of the first 15 hex digits of
``md5('<seed>:<key>')``.  The default fold is ``hash mod k + 1``: it needs no
shuffle and a row's fold never depends on the other rows.  Exact-size folds
and holdouts rank rows by (hash, key) with a distributed rank: rows are
bucketed by the top bits of the hash (uniform, so buckets are balanced),
ranked within their bucket, and offset by the counts of the buckets before
them (a table of at most 2^bits rows).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
FOLDS = 5
HOLDOUT_SHARE = 0.2
HASH_HEX_DIGITS = 15
RANK_BUCKET_BITS = 16


def seeded_hash(key: str | Column, seed: int = SEED) -> Column:
    """The first 15 hex digits of md5('<seed>:<key>') as a non-negative bigint."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, HASH_HEX_DIGITS), 16, 10).cast("long")


def kfold_assign(df: DataFrame, key: str = "review_id", k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in 1..k from the row's own hash."""
    return df.withColumn("fold", (F.pmod(seeded_hash(key, seed), F.lit(k)) + 1).cast("int"))


def hash_rank(df: DataFrame, key: str, seed: int = SEED, bits: int = RANK_BUCKET_BITS) -> tuple[DataFrame, int]:
    """Add ``_rank`` (0-based position in (hash, key) order) and return the row count."""
    hashed = df.withColumn("_h", seeded_hash(key, seed)).withColumn(
        "_bucket", F.shiftright(F.col("_h"), HASH_HEX_DIGITS * 4 - bits)
    )
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
    # At most 2^bits rows: the running offsets fit one task and one broadcast.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", "_bucket_n", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset")
    ).checkpoint(eager=True)
    n = offsets.agg(F.coalesce(F.sum("_bucket_n"), F.lit(0))).collect()[0][0]
    within = Window.partitionBy("_bucket").orderBy("_h", key)
    ranked = (
        hashed.join(F.broadcast(offsets.drop("_bucket_n")), "_bucket")
        .withColumn("_rank", F.col("_offset") + F.row_number().over(within) - 1)
        .drop("_h", "_bucket", "_offset")
    )
    return ranked, int(n)


def kfold_assign_exact(df: DataFrame, key: str = "review_id", k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold``: the (hash, key) order cut into k groups, the first n mod k one row larger."""
    ranked, n = hash_rank(df, key, seed)
    if k > n:
        raise ValueError(f"{k} folds for {n} rows")
    q, rem = divmod(n, k)
    r = F.col("_rank")
    big = F.lit(rem * (q + 1))
    fold = F.when(r < big, F.floor(r / F.lit(q + 1)) + 1).otherwise(F.lit(rem) + F.floor((r - big) / F.lit(max(q, 1))) + 1)
    return ranked.withColumn("fold", fold.cast("int")).drop("_rank")


def holdout_split(
    df: DataFrame, key: str = "review_id", share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_holdout``: the first ceil(share * n) rows in (hash, key) order."""
    ranked, n = hash_rank(df, key, seed)
    size = math.ceil(round(share * n, 9))
    return ranked.withColumn("is_holdout", F.col("_rank") < F.lit(size)).drop("_rank")
