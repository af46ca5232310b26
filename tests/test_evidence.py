"""Drift starts, calibration steps and reviews whose words contradict their label, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from conftest import data_dir
from reelsense.operators.calibration import calibration_steps
from reelsense.operators.drift import drift_starts
from reelsense.plans import features, serving, text
from reelsense.plans.common import training_reviews

DAY = dt.date(2026, 1, 5)
COUNTS = "day date, feature string, bin int, n long"


def test_drift_starts_where_the_values_change(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(4)]
    rows = [(days[0], "neg", 0, 2), (days[1], "neg", 0, 2), (days[3], "neg", 9, 4)]
    rows += [(d, "pos", 3, 5) for d in days] + [(days[0], "neu", 1, 7)]
    got = {r.feature: r for r in drift_starts(spark.createDataFrame(rows, COUNTS)).collect()}
    assert set(got) == {"neg", "pos"}, "a single day has no start of drift"
    assert (got["neg"].start_day, got["neg"].gain, got["neg"].drifted) == (days[3], 5.545177, True)
    assert (got["neg"].before_n, got["neg"].after_n) == (4, 4)
    assert (got["pos"].start_day, got["pos"].gain, got["pos"].psi, got["pos"].drifted) == (days[1], 0.0, 0.0, False)
    assert drift_starts(spark.createDataFrame([], COUNTS)).count() == 0


def test_calibration_is_the_best_rising_fit(spark):
    rng = random.Random(5)
    small = [(1, p, y) for p, y in ((0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1))]
    many = [(2, round(rng.random(), 1), rng.randint(0, 1)) for _ in range(60)] + [(3, 0.5, 1), (3, 0.5, 0)]
    scored = spark.createDataFrame(small + many, "model_version long, probability double, label long")
    got = sorted(map(tuple, calibration_steps(scored, "model_version").collect()))
    assert [r[1:5] + r[6:] for r in got if r[0] == 1] == [(1, 0.1, 0.1, 1, 0.0), (2, 0.2, 0.3, 2, 0.5), (3, 0.4, 0.4, 1, 1.0)]
    assert [r for r in got if r[0] == 3] == [(3, 1, 0.5, 0.5, 2, 0.5, 0.5)]
    values = sorted({p for v, p, _ in many if v == 2})

    def share(low: float, high: float) -> float:
        labels = [y for v, p, y in many if v == 2 and low <= p <= high]
        return sum(labels) / len(labels)

    for p in values:
        best = max(min(share(a, b) for b in values if b >= p) for a in values if a <= p)
        assert [r[6] for r in got if r[0] == 2 and r[2] <= p <= r[3]] == [pytest.approx(best)]


def test_calibration_covers_every_labelled_request(spark):
    d = data_dir("sf0.001")
    n = Counter()
    for r in serving.calibrate_served_probabilities(spark, d).collect():
        n[r.model_version] += r.n
    assert n == {r.model_version: r.n for r in serving.metrics_by_model_version(spark, d).collect()}


def test_mislabelled_reviews_equal_a_plain_version(spark):
    d = data_dir("sf0.001")
    fold = {r.review_id: r.fold for r in features.kfold_assign(spark, d).collect()}
    tokens = {r.review_id: r.tokens for r in text.training_tokens(spark, d).collect()}
    label = {r.review_id: r.label for r in training_reviews(spark, d).select("review_id", "label").collect()}
    expected = {}
    for f in set(fold.values()):
        others = [i for i in fold if fold[i] != f]
        uses = [Counter(w for i in others if label[i] == c for w in tokens[i]) for c in (0, 1)]
        known = set(uses[0]) | set(uses[1])
        size = [sum(u.values()) + len(known) for u in uses]
        sizes = [sum(label[i] == c for i in others) for c in (0, 1)]
        for i in fold:
            if fold[i] == f:
                odds = math.log((sizes[1] + 1) / (sizes[0] + 1)) + sum(
                    math.log((uses[1][w] + 1) / size[1]) - math.log((uses[0][w] + 1) / size[0]) for w in tokens[i] if w in known
                )
                if odds < -1e-9 if label[i] == 1 else odds > 1e-9:
                    expected[i] = odds
    got = {r.review_id: r.log_odds for r in text.find_mislabelled_reviews(spark, d).collect()}
    assert expected and got == pytest.approx(expected, abs=1e-9)
