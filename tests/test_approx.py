"""Approximate jobs checked against exact computations within their stated error."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from reelsense.plans import serving, text
from reelsense.sources.tables import read_table


def test_distinct_requests_within_five_percent(spark):
    d = data_dir("sf0.01")
    rows = read_table(spark, d, "scoring_requests")
    exact = {
        (r.client_id, r.day): (r.rows, r.n)
        for r in rows.groupBy("client_id", serving.utc_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("request_id").alias("n"))
        .collect()
    }
    got = serving.approx_distinct_requests_by_client_day(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n_rows, n = exact[(r.client_id, r.day)]
        assert r.rows == n_rows and abs(r.distinct_requests - n) <= 0.05 * n


def test_latency_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    rows = read_table(spark, d, "scoring_requests").dropDuplicates(["request_id"]).filter(F.col("latency_ms").isNotNull())
    values: dict = {}
    for r in rows.select("client_id", "latency_ms").collect():
        values.setdefault(r.client_id, []).append(r.latency_ms)
    for r in serving.approx_latency_quantiles_by_client(spark, d).collect():
        xs = sorted(values[r.client_id])
        n = len(xs)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            rank = math.ceil(q * n)
            allowed = set(xs[max(rank - 1 - slack, 0) : min(rank + slack, n)])
            assert got in allowed, (r.client_id, q)


def test_top_words_within_their_error(spark, monkeypatch):
    d = data_dir("sf0.01")
    exact = Counter(w for r in text.tokenize(spark, d).collect() for w in r.tokens)
    total = sum(exact.values())
    least = sorted(exact.values(), reverse=True)[text.TOP_WORDS - 1]
    for tracked in (text.TRACKED_WORDS, 4_000):
        monkeypatch.setattr(text, "TRACKED_WORDS", tracked)
        got = {r.word: r.est_count for r in text.approx_top_words(spark, d).collect()}
        assert len(got) == text.TOP_WORDS
        assert all(exact[w] <= n <= exact[w] + 0.001 * total for w, n in got.items())
        assert {w for w, n in exact.items() if n > least + 0.001 * total} <= set(got)
