"""Stream jobs over small landing folders that the tests write, with stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_dir
from reelsense.operators.dedupe import distinct_deliveries
from reelsense.operators.sentiment import SentimentRules, score_sentiment
from reelsense.operators.validation import with_review_reason
from reelsense.plans.reviews import good_review_rows
from reelsense.sources.tables import REVIEWS, SCORING_REQUESTS, read_table
from reelsense.streaming.requests import dedupe_requests_stream, drift_windows_stream, request_volume_stream
from reelsense.streaming.reviews import StreamPaths, ingest_reviews_stream, read_quarantine, score_reviews_stream

T0 = dt.datetime(2026, 1, 5, 12, 0, tzinfo=dt.timezone.utc)


def _review(i, minutes, text=b"a good film", split="train", label=1, rating=8):
    # Made-up review deliveries for the test.
    ts = T0 + dt.timedelta(minutes=minutes)
    return (i, 7, split, label, rating, text, f"landing/{split}/pos/{i}_{rating}.txt", ts - dt.timedelta(days=1), ts)


SLICES = [
    [_review(1, 0), _review(2, 1, b"caf\xe9 bad"), _review(3, 2, b"not good at all", label=0, rating=2)],
    [_review(4, 10, None), _review(5, 11, b"fine", label=7), _review(1, 0)],
    [_review(3, 20, b"not good, really bad", label=0, rating=1), _review(6, 21, b"GOOD!!", split="unsupervised", label=-1, rating=None), _review(4, 10, None)],
]


def _land(spark, root, slices, start=0):
    for i, rows in enumerate(slices, start):
        spark.createDataFrame(rows, REVIEWS).coalesce(1).write.parquet(os.path.join(root, f"slice_{i:04d}"))


def test_ingest_stream_survives_restart_and_matches_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    _land(spark, landing, SLICES[:2])
    first = ingest_reviews_stream(spark, landing + "/*", paths, max_files=1).count()
    _land(spark, landing, SLICES[2:], start=2)
    got = ingest_reviews_stream(spark, landing + "/*", paths, max_files=1)
    # Running again with nothing new changes nothing.
    again = ingest_reviews_stream(spark, landing + "/*", paths, max_files=1)
    every = spark.createDataFrame([r for s in SLICES for r in s], REVIEWS)
    expected = good_review_rows(with_review_reason(distinct_deliveries(every)))
    key = lambda r: (r.review_id, r.ingested_at)
    assert first < got.count()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert again.count() == got.count()
    reasons = {r.review_id: r.reason for r in read_quarantine(spark, paths).collect()}
    assert reasons == {2: "invalid_utf8", 5: "bad_label"}
    assert len({key(r) for r in got.collect()}) == got.count()


def test_ingest_stream_takes_late_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    days = 24 * 60
    _land(spark, landing, [[_review(1, 9 * days)]])
    ingest_reviews_stream(spark, landing + "/*", paths)
    _land(spark, landing, [[_review(2, 0), _review(3, 1, b"caf\xe9")], [_review(2, 0), _review(3, 1, b"caf\xe9"), _review(1, 9 * days)]], start=1)
    got = ingest_reviews_stream(spark, landing + "/*", paths, max_files=1)
    assert sorted(r.review_id for r in got.collect()) == [1, 2]
    assert [r.review_id for r in read_quarantine(spark, paths).collect()] == [3]


def test_score_stream_scores_each_delivery_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, SLICES)
    rules = SentimentRules(
        spark.createDataFrame([("good", 1.9), ("bad", -2.5)], "term string, valence double"),
        spark.createDataFrame([("really", 0.293)], "term string, shift double"),
        spark.createDataFrame([("not",)], "term string"),
        spark.createDataFrame([], "phrase string, valence double"),
    )
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    got = score_reviews_stream(spark, landing + "/*", rules, paths, max_files=2)
    every = spark.createDataFrame([r for s in SLICES for r in s], REVIEWS)
    valid = distinct_deliveries(every).filter(F.col("review_id") != 2).withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    expected = score_sentiment(valid, rules, keys=["review_id", "ingested_at"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def _request(i, minutes, logged_after=0.0, version=2):
    # Made-up request log rows for the test.
    ts = T0 + dt.timedelta(minutes=minutes)
    return (i, ts, ts + dt.timedelta(minutes=logged_after), "app", "sentiment_classifier", version, [0.1, 0.7, 0.2, 0.3], 12)


def test_request_streams(spark, scratch):
    slices = [
        [_request(1, 0), _request(2, 5), _request(3, 70)],
        [_request(1, 0), _request(4, 130), _request(5, 131, logged_after=10)],
        [_request(6, 200), _request(2, 5, logged_after=0)],
    ]
    landing = os.path.join(scratch, "requests")
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, SCORING_REQUESTS).coalesce(1).write.parquet(os.path.join(landing, f"slice_{i:04d}"))
    volume = request_volume_stream(spark, landing + "/*", StreamPaths(os.path.join(scratch, "v"), os.path.join(scratch, "vc")), max_files=1)
    counts = {r.window_start.replace(tzinfo=None): r.requests for r in volume.collect()}
    hour = lambda m: (T0 + dt.timedelta(minutes=m)).replace(tzinfo=None, minute=0)
    assert counts == {hour(0): 4, hour(70): 1, hour(130): 2, hour(200): 1}
    first = dedupe_requests_stream(spark, landing + "/*", StreamPaths(os.path.join(scratch, "d"), os.path.join(scratch, "dc")), max_files=1)
    ids = sorted(r.request_id for r in first.collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_drift_counts_a_request_once_however_late_it_lands(spark, scratch):
    day = 24 * 60
    slices = [[_request(1, 9 * day), _request(1, 9 * day)], [_request(2, 0), _request(3, 5), _request(1, 9 * day)], [_request(2, 0), _request(4, 3, version=99)]]
    landing = os.path.join(scratch, "requests")
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, SCORING_REQUESTS).coalesce(1).write.parquet(os.path.join(landing, f"slice_{i:04d}"))
    weights = read_table(spark, data_dir("sf0.001"), "model_weights")
    features = {"neg": (F.col("features")[0], 0.0, 1.0)}
    baseline = spark.createDataFrame([("neg", 1, 10)], "feature string, bin int, n long")
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    got = drift_windows_stream(spark, landing + "/*", weights, baseline, features, paths, max_files=1).collect()
    assert sorted((r.day, r.n) for r in got) == [(T0.date(), 2), ((T0 + dt.timedelta(days=9)).date(), 1)]
    assert all(r.psi == 0 and not r.drifted for r in got)
