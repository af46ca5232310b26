"""Mined negatives against a plain search over all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsense.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_mining(rows: list[tuple], every: int) -> list[tuple]:
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label, _ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, label, codes in {(i, y, tuple(c)) for i, y, c in usable if i % every == 0}:
        scored = sorted((-sum(a * b for a, b in zip(codes, c)), i, y) for i, y, c in usable if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            band = [(i, -s) for s, i, y in scored if y != label and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(anchor, positive, k + 1, i, -score, s) for k, (i, s) in enumerate(band[:10])]
    return sorted(out)


def vectors(spread: float) -> list[tuple]:
    """Made-up clusters of vectors of many lengths, with ties, repeats, short vectors and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(1500):
        v = (centres[i % 12] + spread * rng.normal(size=8)) * rng.choice([0.1, 0.5, 1.0])
        rows.append((i, [float(np.float32(x)) for x in v], int(rng.integers(3)) if i % 9 else i % 12 % 3, "x"))
    rows += [(2000 + i, rows[i][1], rows[i][2], "x") for i in range(0, 300, 7)]
    rows += [(3000, [1.0, -1.0], 1, "x"), (3010, [], 1, "x"), (3020, [0.0] * 8, 2, "x"), (3030, [-0.5] * 8, 7, "x")]
    rows += [(None, [1.0] * 8, 1, "x"), (3040, None, 1, "x"), (3050, [1.0, None], 1, "x"), (3060, [float("nan")], 1, "x"), (3070, [float("inf")], 1, "x"), (3080, [1.0] * 8, None, "x")]
    return [*rows, rows[5], rows[20], rows[20]]


@pytest.mark.parametrize("spread", [0.02, 0.6])
def test_mining_equals_a_plain_search(spark, monkeypatch, spread):
    """Small buckets, so that tight clusters are pruned by coordinates and wide ones are not."""
    monkeypatch.setattr(hard_negatives, "BUCKET", 128)
    rows = vectors(spread)
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_mining(rows, 10)


def test_coordinate_ranges_prune():
    """Candidates are few in a tight cluster, and none that scores enough is left out."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8))
    centres *= 256 / np.linalg.norm(centres, axis=1, keepdims=True)
    codes = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(size=(2000, 8)))
    bucket = hard_negatives._bucket(np.arange(2000), np.zeros(2000, np.int64), codes)
    anchor = hard_negatives.Anchor(0, 0, codes[0], 5)
    scores = bucket.codes @ anchor.codes
    least = int(0.998 * anchor.length**2)
    rows = hard_negatives._candidates(bucket, anchor.codes, anchor.length, anchor.focus, least)
    assert set(np.flatnonzero(scores >= least)) <= set(rows.tolist())
    assert 50 <= len(rows) < 200


@pytest.mark.parametrize("rows", [[], [(1, [0.5], 1, "x")], [(0, [0.5], 1, "x")]])
def test_next_to_nothing(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
