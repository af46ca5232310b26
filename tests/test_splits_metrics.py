from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelsense.functions.network import bce
from reelsense.operators.drift import bin_counts, psi
from reelsense.operators.metrics import classification_report, confusion_cells, loss_and_accuracy
from reelsense.operators.splits import holdout_split, kfold_assign, kfold_assign_exact, seeded_hash
from reelsense.plans import features


def test_fold_hash_golden(spark):
    keys = spark.createDataFrame([(k,) for k in range(1, 7)], "review_id long")
    rows = kfold_assign(keys.withColumn("h", seeded_hash("review_id")), "review_id").orderBy("review_id").collect()
    assert rows[0].h == 401063473960680634
    assert [r.fold for r in rows] == [5, 2, 5, 1, 5, 5]


def test_exact_folds_and_holdout_sizes(spark):
    keys = spark.range(399).withColumnRenamed("id", "review_id")
    sizes = sorted(r["count"] for r in kfold_assign_exact(keys, "review_id").groupBy("fold").count().collect())
    assert sizes == [79, 80, 80, 80, 80]
    exact = kfold_assign_exact(keys, "review_id").withColumn("h", seeded_hash("review_id")).toPandas()
    order = exact.sort_values(["h", "review_id"])["fold"].tolist()
    assert order == sorted(order)
    held = holdout_split(keys, "review_id").filter("is_holdout").count()
    assert held == math.ceil(0.2 * 399)
    with pytest.raises(ValueError):
        kfold_assign_exact(keys.limit(3), "review_id")


def test_folds_cover_the_feature_rows(spark):
    d = data_dir("sf0.01")
    folds = features.kfold_assign(spark, d)
    keys = features.training_reviews(spark, d).select("review_id")
    assert folds.count() == keys.count() == folds.select("review_id").distinct().count()
    counts = features.fold_label_counts(spark, d).collect()
    assert sum(r.n for r in counts) == keys.count()


def test_metric_golden(spark):
    labels = [1, 1, 1, 0, 0, 0, 0, 1, 0]
    probs = [0.9, 0.6, 0.5, 0.2, 0.7, 0.1, 0.4, 0.3, 0.05]
    df = spark.createDataFrame(list(zip(labels, probs)), "label long, probability double").withColumn(
        "predicted", (F.col("probability") > 0.5).cast("int")
    )
    row = loss_and_accuracy(df).collect()[0]
    assert row.n == 9 and row.loss == pytest.approx(0.511989, abs=1e-6) and row.accuracy == pytest.approx(6 / 9)
    cells = {(r.actual, r.predicted): r.n for r in confusion_cells(df).collect()}
    assert cells == {(0, 0): 4, (0, 1): 1, (1, 0): 2, (1, 1): 2}
    report = {r.row: r for r in classification_report(confusion_cells(df)).collect()}
    assert (report["0"].precision, report["0"].recall, report["0"].f1, report["0"].support) == pytest.approx((0.6667, 0.8, 0.7273, 5), abs=1e-4)
    assert (report["1"].precision, report["1"].recall, report["1"].f1) == pytest.approx((0.6667, 0.5, 0.5714), abs=1e-4)
    assert (report["macro avg"].precision, report["macro avg"].recall, report["macro avg"].f1) == pytest.approx((0.6667, 0.65, 0.6494), abs=1e-4)
    assert report["weighted avg"].f1 == pytest.approx(0.658, abs=1e-3)
    assert report["accuracy"].precision is None and report["accuracy"].f1 == pytest.approx(0.6667, abs=1e-4)


def test_never_predicted_class_has_zero_precision(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "label long, predicted int")
    report = {r.row: r for r in classification_report(confusion_cells(df)).collect()}
    assert report["1"].precision == 0 and report["1"].f1 == 0
    cells = confusion_cells(df).collect()
    assert len(cells) == 4


def test_bce_clips(spark):
    row = spark.range(1).select(bce(F.lit(1), F.lit(0.0)).alias("a"), bce(F.lit(0), F.lit(1.0)).alias("b")).collect()[0]
    assert row.a == pytest.approx(-math.log(1e-7)) and row.b == pytest.approx(-math.log(1e-7), rel=1e-6)


def test_psi_golden(spark):
    base = spark.createDataFrame([(0.05,), (0.95,)], "x double")
    cur = spark.createDataFrame([(0.05,), (0.95,), (0.95,), (0.96,)], "x double")
    cols = {"x": (F.col("x"), 0.0, 1.0)}
    row = psi(bin_counts(base, cols), bin_counts(cur, cols)).collect()[0]
    assert row.psi == pytest.approx(0.274653, abs=1e-6) and row.drifted
    same = psi(bin_counts(base, cols), bin_counts(base, cols)).collect()[0]
    assert same.psi == 0.0


def test_bins_keep_edges_and_clamp(spark):
    df = spark.createDataFrame([(-1.0,), (-0.8,), (1.0,), (1.7,), (-3.0,)], "x double")
    rows = bin_counts(df, {"c": (F.col("x"), -1.0, 1.0)}).collect()
    got = {r.bin: r.n for r in rows}
    assert got == {0: 2, 1: 1, 9: 2}
