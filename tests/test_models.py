from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelsense.operators.scoring import score_with_version
from reelsense.plans import models
from reelsense.sources.registry import ModelRegistry, RegistryError, layers_to_rows
from reelsense.sources.tables import read_table


def identity_layers():
    """Weights that copy the four inputs through and read the fourth unit."""
    w1 = np.zeros((4, 16))
    w1[np.arange(4), np.arange(4)] = 1.0
    w3 = np.zeros((16, 1))
    w3[3, 0] = 1.0
    return [(1, "relu", w1.tolist(), [0.0] * 16), (2, "relu", np.eye(16).tolist(), [0.0] * 16), (3, "sigmoid", w3.tolist(), [0.0])]


def test_forward_pass_golden(spark):
    weights = layers_to_rows(spark, identity_layers()).withColumn("model_name", F.lit("m")).withColumn("version", F.lit(1).cast("long"))
    rows = spark.createDataFrame([([0.1, 0.1, 0.1, 0.7],), ([0.1, 0.1, 0.1, -0.7],)], "features array<double>")
    got = [(round(r.probability, 6), r.predicted) for r in score_with_version(rows, weights, "m", 1).collect()]
    assert sorted(got) == [(0.5, 0), (0.668188, 1)]


def test_bad_feature_vector_raises(spark):
    weights = layers_to_rows(spark, identity_layers()).withColumn("model_name", F.lit("m")).withColumn("version", F.lit(1).cast("long"))
    rows = spark.createDataFrame([([0.1, float("nan"), 0.1, 0.7],)], "features array<double>")
    with pytest.raises(Exception):
        score_with_version(rows, weights, "m", 1).collect()


def _toy_rows(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    comp = rng.uniform(-1, 1, n)
    label = (comp + rng.normal(0, 0.3, n) > 0).astype(int)
    rows = [(i, [0.1, 0.8, 0.1, float(c)], int(l), int(i % 5) + 1) for i, (c, l) in enumerate(zip(comp, label))]
    return spark.createDataFrame(rows, "review_id long, features array<double>, label long, fold int")


def test_holdout_history_ends_where_the_report_does(spark):
    d = data_dir("sf0.001")
    h = models.holdout_training_history(spark, d).toPandas()
    assert h.epoch.tolist() == list(range(1, 31))
    assert np.isfinite(h).all().all() and (h[["loss", "val_loss"]] > 0).all().all()
    models.holdout_train_evaluate(spark, d)
    cells = spark.table("default.holdout_confusion_matrix").toPandas()
    counts = cells.select_dtypes("number").iloc[:, -1]
    right = counts[cells.iloc[:, 0] == cells.iloc[:, 1]].sum()
    assert h.val_accuracy.iloc[-1] == pytest.approx(right / counts.sum())


def test_unknown_version_is_an_error(spark):
    with pytest.raises(RegistryError):
        models.batch_score(spark, data_dir("sf0.001"), version=99)


def test_cross_validation_history(spark):
    h = models.cross_validate_from_feature_table(spark, data_dir("sf0.001")).toPandas()
    assert len(h) == 150 and set(h.fold) == {1, 2, 3, 4, 5}
    assert (h.step == (h.fold - 1) * 30 + h.epoch).all()
    assert np.isfinite(h[["loss", "val_loss"]].to_numpy()).all() and (h.loss > 0).all()
    assert h.accuracy.between(0, 1).all() and h.val_accuracy.between(0, 1).all()
    assert dict(zip(h.fold, h.batch_size)) == {1: 10, 2: 15, 3: 20, 4: 25, 5: 30}


def test_registry_promote_and_register(spark):
    d = data_dir("sf0.001")
    reg = ModelRegistry.create(spark, read_table(spark, d, "model_versions"), read_table(spark, d, "model_weights"), prefix="default.test_registry")
    before = reg.production_version()
    staging = reg.staging_version()
    stages = {r.version: r.stage for r in reg.promote("sentiment_classifier", staging).collect()}
    assert stages[staging] == "Production" and stages[before] == "Archived"
    assert list(stages.values()).count("Production") == 1
    with pytest.raises(RegistryError):
        reg.promote("sentiment_classifier", 999)
    version = reg.register("sentiment_classifier", layers_to_rows(spark, identity_layers()))
    assert version == max(stages) + 1
    assert reg.layer_rows("sentiment_classifier", version).count() == 3
    assert reg.versions().filter(F.col("version") == version).collect()[0].stage == "None"


def test_number_of_a_half_finished_registration_is_not_reused(spark):
    d = data_dir("sf0.001")
    weights = read_table(spark, d, "model_weights")
    orphan = weights.withColumn("version", F.lit(70).cast("long")).dropDuplicates(["layer"])
    reg = ModelRegistry.create(
        spark, read_table(spark, d, "model_versions"), weights.unionByName(orphan), prefix="default.test_half_registry"
    )
    assert reg.next_version() == 71


def test_every_version_of_every_model_scores_each_row(spark):
    from reelsense.operators.scoring import score_with_every_version

    weights = read_table(spark, data_dir("sf0.001"), "model_weights")
    both = weights.unionByName(weights.withColumn("model_name", F.lit("other")))
    rows = spark.createDataFrame([(1, [0.1, 0.7, 0.2, 0.3]), (2, [0.3, 0.5, 0.2, -0.3])], "id long, features array<double>")
    found = score_with_every_version(rows, both).collect()
    pairs = {(r.model_name, r.version) for r in both.select("model_name", "version").distinct().collect()}
    assert {(r.id, r.model_name, r.version) for r in found} == {(i, *pair) for i in (1, 2) for pair in pairs}
    assert len(found) == 2 * len(pairs) and len({name for name, _ in pairs}) == 2


def test_smoke_score(spark):
    row = models.production_smoke_score(spark, data_dir("sf0.001")).collect()[0]
    assert row.probability is not None and 0 < row.probability < 1


def test_unrolled_scoring_equals_array_scoring(spark):
    from reelsense.operators import scoring

    d = data_dir("sf0.01")
    weights = read_table(spark, d, "model_weights")
    rows = (
        read_table(spark, d, "scoring_requests")
        .dropDuplicates(["request_id"])
        .filter(F.size("features") == 4)
        .filter(F.forall("features", lambda v: v.isNotNull() & ~F.isnan(v)))
    )
    literal = {r.request_id: r.probability for r in scoring.score_served(rows, weights).collect()}
    models = scoring.model_table(weights).withColumnRenamed("version", "model_version")
    arrays = {r.request_id: r.probability for r in scoring.forward(rows.join(models, ["model_name", "model_version"], "left")).collect()}
    assert literal.keys() == arrays.keys()
    for k, p in arrays.items():
        assert (p is None and literal[k] is None) or abs(p - literal[k]) < 1e-12


def test_carried_weights_start_from_the_fold_before(spark, monkeypatch):
    """Each fold starts with the state in which the one before it ended."""
    starts, ends = [], []
    train = models.train_network

    def watched(*args, init=None, **more):
        result = train(*args, init=init, **more)
        starts.append(init and init[0])
        ends.append(result.states[0])
        return result

    monkeypatch.setattr(models, "train_network", watched)
    history = models.cross_validate_carry_weights(spark, data_dir("sf0.001"), "default.carry_test").collect()
    assert sorted(r.step for r in history) == list(range(1, 151))
    assert starts[0] is None
    for start, end in zip(starts[1:], ends[:-1], strict=True):
        assert np.array_equal(start, end)


def test_release_follows_the_losses(spark):
    found = {r.role: r for r in models.release_if_better(spark, data_dir("sf0.001")).collect()}
    old, new = found["production"], found["candidate"]
    assert new.version > old.version and old.test_n == new.test_n > 0
    released = new.loss < old.loss
    assert (old.stage, new.stage) == (("Archived", "Production") if released else ("Production", "None"))


def test_unlabelled_reviews_get_a_class(spark):
    from reelsense.plans.common import decoded_current_reviews

    d = data_dir("sf0.001")
    found = {r.review_id for r in models.classify_unlabelled_reviews(spark, d).select("review_id").collect()}
    latest = decoded_current_reviews(spark, d).select("review_id", "label").collect()
    assert found == {r.review_id for r in latest if r.label not in (0, 1)}


def test_retraining_compares_on_one_holdout(spark):
    rows = models.retrain_on_drift(spark, data_dir("sf0.01")).collect()
    if rows:
        old, new = sorted(rows, key=lambda r: r.role, reverse=True)
        assert (old.role, new.role) == ("production", "candidate") and old.holdout_n == new.holdout_n > 0
        assert new.promoted == (new.loss < old.loss)
