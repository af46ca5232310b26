"""Jobs compared with the reference SQL that states their result, run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from conftest import data_dir
from reelsense.plans import features, reviews, serving

TABLES = ("reviews", "scoring_requests", "label_feedback", "model_weights", "model_versions")

CASES = [
    ("dedupe_reviews", reviews.dedupe_reviews, reviews.LATEST_REVIEWS_SQL),
    ("read_labeled_text", reviews.read_labeled_text, reviews.READ_LABELED_TEXT_SQL),
    ("take_n", reviews.take_n, reviews.FIRST_TRAIN_DELIVERIES_SQL),
    ("split_label_balance", reviews.split_label_balance, reviews.SPLIT_LABEL_BALANCE_SQL),
    ("label_rating_consistency", reviews.label_rating_consistency, reviews.LABEL_RATING_CONSISTENCY_SQL),
    ("review_key_conflicts", reviews.review_key_conflicts, reviews.REVIEW_KEY_CONFLICTS_SQL),
    ("quarantine_invalid_reviews", reviews.quarantine_invalid_reviews, reviews.QUARANTINED_DELIVERIES_SQL),
    ("decode_text", reviews.decode_text, reviews.DECODED_DELIVERIES_SQL),
    (
        "ingest_review_files",
        lambda s, d: reviews.ingest_review_files(s, d, "default.oracle_bronze_" + d.rstrip("/").split("/")[-1].replace(".", "_")),
        reviews.INGESTED_DELIVERIES_SQL,
    ),
    ("kfold_assign", features.kfold_assign, features.HASH_FOLDS_SQL),
    ("kfold_assign_exact", features.kfold_assign_exact, features.EXACT_FOLDS_SQL),
    ("holdout_split", features.holdout_split, features.HOLDOUT_SQL),
    ("fold_label_counts", features.fold_label_counts, features.FOLD_LABEL_COUNTS_SQL),
    ("dataset_shape", features.dataset_shape, features.TRAINING_MATRIX_SHAPE_SQL),
    ("training_quarantine", features.training_quarantine, features.TRAINING_QUARANTINE_SQL),
    ("dedupe_feedback", serving.dedupe_feedback, serving.FINAL_FEEDBACK_SQL),
    ("label_coverage", serving.label_coverage, serving.LABEL_COVERAGE_SQL),
    ("serving_latency_daily", serving.serving_latency_daily, serving.SERVING_LATENCY_DAILY_SQL),
    ("validate_requests", serving.validate_requests, serving.UNSCORABLE_REQUESTS_SQL),
    ("detect_drift", serving.detect_drift, serving.FEATURE_DRIFT_SQL),
    ("score_request_log", serving.score_request_log, serving.SCORED_REQUESTS_SQL),
    ("client_daily_usage", serving.client_daily_usage, serving.CLIENT_DAILY_USAGE_SQL),
    ("metrics_by_model_version", serving.metrics_by_model_version, serving.SERVED_VERSION_METRICS_SQL),
    ("monitor_model_performance", serving.monitor_model_performance, serving.DAILY_VERSION_MONITOR_SQL),
    ("prediction_drift", serving.prediction_drift, serving.PREDICTION_DRIFT_SQL),
    ("compare_model_versions", serving.compare_model_versions, serving.VERSION_COMPARISON_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(request.param)}/{t}.parquet')")
    yield con, request.param
    con.close()


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, name, job, sql):
    con, scale = duck
    got = job(spark, data_dir(scale))
    expected = con.execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(expected)
