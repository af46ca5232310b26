"""Model jobs: train, cross-validate, register, promote, score and evaluate the classifier."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.metrics import classification_report as report_from_cells
from reelsense.operators.metrics import confusion_cells, loss_accuracy_columns
from reelsense.operators.scoring import score_with_every_version, score_with_version
from reelsense.operators.sentiment import SCORE_COLUMNS, SentimentRules, score_sentiment
from reelsense.operators.splits import holdout_split as assign_holdout
from reelsense.operators.splits import kfold_assign as assign_folds
from reelsense.operators.training import MAX_TRAIN_ROWS, Run, TrainConfig, TrainResult, layer_rows, train_network
from reelsense.plans.common import decoded_current_reviews
from reelsense.plans.features import build_feature_table, feature_matrix, feature_scores, to_feature_matrix
from reelsense.sources.feature_store import FEATURE_TABLE, read_feature_table
from reelsense.sources.registry import MODEL_NAME, PRODUCTION, ModelRegistry, RegistryError, layers_to_rows
from reelsense.sources.tables import read_table

FOLDS = 5
CV_BATCH_SIZES = (10, 15, 20, 25, 30)
PROBE = [0.1, 0.1, 0.1, 0.7]
HISTORY_COLUMNS = ("fold", "epoch", "step", "batch_size", "loss", "accuracy", "val_loss", "val_accuracy")
LAYER_SCHEMA = "layer bigint, activation string, weights array<array<double>>, bias array<double>"

NESTEROV = TrainConfig()
ADAM = TrainConfig(dropout=0.5, optimizer="adam", batch_size=25)


def resolve_production(versions: DataFrame, weights: DataFrame, model_name: str = MODEL_NAME) -> int:
    """The one version staged exactly 'Production' with weights for layers 1 to 3."""
    rows = versions.filter((F.col("model_name") == model_name) & (F.col("stage") == PRODUCTION)).select("version").distinct().limit(2).collect()
    if len(rows) != 1:
        raise RegistryError(f"{model_name} has {len(rows) or 'no'} Production versions")
    return require_weights(weights, int(rows[0].version), model_name)


def require_weights(weights: DataFrame, version: int, model_name: str = MODEL_NAME) -> int:
    """``version``, after checking that weights for layers 1 to 3 are registered for it."""
    layers = {int(r.layer) for r in weights.filter((F.col("model_name") == model_name) & (F.col("version") == version)).select("layer").distinct().collect()}
    if not {1, 2, 3} <= layers:
        raise RegistryError(f"{model_name} v{version} lacks layer weights")
    return version


def _registry_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "model_weights")


def batch_score(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Probability and class for every feature row from one registered version (Production by default)."""
    versions, weights = _registry_inputs(spark, data_dir)
    version = resolve_production(versions, weights) if version is None else require_weights(weights, version)
    scored = score_with_version(feature_matrix(spark, data_dir), weights, MODEL_NAME, version)
    return scored.select("review_id", F.lit(version).cast("long").alias("version"), "probability", "predicted")


def production_smoke_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the Production version and score the probe vector; the prediction must exist."""
    versions, weights = _registry_inputs(spark, data_dir)
    version = resolve_production(versions, weights)
    probe = spark.createDataFrame([(PROBE,)], "features array<double>")
    scored = score_with_version(probe, weights, MODEL_NAME, version)
    checked = F.when(
        F.col("probability").isNotNull() & (F.col("probability") > 0) & (F.col("probability") < 1), F.col("probability")
    ).otherwise(F.raise_error(F.lit("the Production model gave no usable prediction")))
    return scored.select(F.lit(version).cast("long").alias("version"), checked.cast("double").alias("probability"), "predicted")


def promote_model_version(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Move ``version`` (default: the Staging one) to Production, archiving the one it replaces."""
    versions, weights = _registry_inputs(spark, data_dir)
    registry = ModelRegistry.create(spark, versions, weights)
    version = registry.staging_version(MODEL_NAME) if version is None else version
    return registry.promote(MODEL_NAME, version)


def _labelled_production_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    versions, weights = _registry_inputs(spark, data_dir)
    version = resolve_production(versions, weights)
    rows = feature_matrix(spark, data_dir).filter(F.col("label").isNotNull())
    return score_with_version(rows, weights, MODEL_NAME, version)


def loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped cross-entropy and accuracy of the Production model on the labelled feature rows."""
    return _labelled_production_scores(spark, data_dir).agg(*loss_accuracy_columns())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class counts for the Production model, zero cells included."""
    return confusion_cells(_labelled_production_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return report_from_cells(confusion_matrix(spark, data_dir))


def fold_metrics_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out loss and accuracy of every registered version on every fold."""
    weights = read_table(spark, data_dir, "model_weights")
    scored = score_with_every_version(assign_folds(feature_matrix(spark, data_dir), "review_id"), weights)
    return scored.groupBy("model_name", "version", "fold").agg(*loss_accuracy_columns())


# --- training -------------------------------------------------------------------


def _layers_frame(spark: SparkSession, params: np.ndarray) -> DataFrame:
    return spark.createDataFrame(layer_rows(params), LAYER_SCHEMA)


def train_classifier(spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """Fit the network with Nesterov SGD (batch 20, 30 epochs) on every feature row; its layer rows."""
    rows = feature_matrix(spark, data_dir).filter(F.col("label").isNotNull())
    result = train_network(rows, NESTEROV, [Run(0)], max_train_rows=max_train_rows)
    return _layers_frame(spark, result.params(0))


def _holdout_rows(matrix: DataFrame) -> DataFrame:
    """Fold 1 marks the holdout, fold 0 the training part."""
    split = assign_holdout(matrix, "review_id")
    return split.withColumn("fold", F.col("is_holdout").cast("int")).drop("is_holdout")


def train_classifier_adam(spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """The Adam variant (dropout 0.5, batch 25) on the 80% training part of the holdout split."""
    rows = _holdout_rows(feature_matrix(spark, data_dir).filter(F.col("label").isNotNull()))
    result = train_network(rows, ADAM, [Run(0, val_fold=1)], max_train_rows=max_train_rows)
    return _layers_frame(spark, result.params(0))


def _holdout_run(spark: SparkSession, data_dir: str, max_train_rows: int) -> tuple[DataFrame, TrainResult]:
    """The labelled rows, with the holdout as fold 1, and the Adam variant trained on the others."""
    rows = _holdout_rows(feature_matrix(spark, data_dir).filter(F.col("label").isNotNull())).checkpoint(eager=True)
    return rows, train_network(rows, ADAM, [Run(0, val_fold=1)], max_train_rows=max_train_rows)


def holdout_training_history(spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """Loss and accuracy per epoch of the run that :func:`holdout_train_evaluate` reports on."""
    _, result = _holdout_run(spark, data_dir, max_train_rows)
    columns = ["epoch", "loss", "accuracy", "val_loss", "val_accuracy"]
    schema = "epoch int, loss double, accuracy double, val_loss double, val_accuracy double"
    return spark.createDataFrame(result.history[columns], schema)


def holdout_train_evaluate(spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """Train the Adam variant on 80% and report per-class metrics on the holdout.

    The holdout's confusion matrix is written as a side table.
    """
    from reelsense.sources.catalog import replace_table

    rows, result = _holdout_run(spark, data_dir, max_train_rows)
    weights = _layers_frame(spark, result.params(0)).withColumn("model_name", F.lit(MODEL_NAME)).withColumn("version", F.lit(0).cast("long"))
    holdout = rows.filter(F.col("fold") == 1)
    scored = score_with_version(holdout, weights, MODEL_NAME, 0)
    cells = replace_table(spark, "default.holdout_confusion_matrix", confusion_cells(scored), comment="Holdout confusion matrix")
    return report_from_cells(cells)


def _history_frame(spark: SparkSession, result: TrainResult, folds: list[int], batch_sizes: dict[int, int], epochs: int) -> DataFrame:
    h = result.history.copy()
    h["fold"] = h["run"].map(dict(zip(range(len(folds)), folds)))
    h["batch_size"] = h["fold"].map(batch_sizes)
    h["step"] = (h["fold"] - 1) * epochs + h["epoch"]
    h = h[list(HISTORY_COLUMNS)]
    schema = "fold int, epoch int, step int, batch_size int, loss double, accuracy double, val_loss double, val_accuracy double"
    return spark.createDataFrame(h.astype({"fold": int, "epoch": int, "step": int, "batch_size": int}), schema)


def _cv_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    build_feature_table(spark, data_dir, name)
    stored = read_feature_table(spark, name)
    return assign_folds(to_feature_matrix(stored).filter(F.col("label").isNotNull()), "review_id", FOLDS)


def cross_validate_from_feature_table(
    spark: SparkSession, data_dir: str, name: str = FEATURE_TABLE, max_train_rows: int = MAX_TRAIN_ROWS
) -> DataFrame:
    """Five-fold cross-validation from the stored feature table, fresh weights per fold.

    All five folds train side by side in the same 30 epoch jobs; each fold's
    held-out rows only ever validate it.
    """
    rows = _cv_rows(spark, data_dir, name)
    sizes = dict(zip(range(1, FOLDS + 1), CV_BATCH_SIZES))
    runs = [Run(f - 1, val_fold=f, batch_size=sizes[f]) for f in range(1, FOLDS + 1)]
    result = train_network(rows, NESTEROV, runs, max_train_rows=max_train_rows)
    return _history_frame(spark, result, list(range(1, FOLDS + 1)), sizes, NESTEROV.epochs)


def cross_validate_carry_weights(
    spark: SparkSession, data_dir: str, name: str = FEATURE_TABLE, max_train_rows: int = MAX_TRAIN_ROWS
) -> DataFrame:
    """Cross-validation where one network keeps training through folds 1 to 5 without reset."""
    rows = _cv_rows(spark, data_dir, name).checkpoint(eager=True)
    sizes = dict(zip(range(1, FOLDS + 1), CV_BATCH_SIZES))
    state = None
    histories = []
    for fold in range(1, FOLDS + 1):
        result = train_network(
            rows, NESTEROV, [Run(0, val_fold=fold, batch_size=sizes[fold])], init=state, max_train_rows=max_train_rows
        )
        state = {0: result.states[0]}
        h = result.history.copy()
        h["run"] = fold - 1
        histories.append(h)
    merged = TrainResult(state, pd.concat(histories), NESTEROV)
    return _history_frame(spark, merged, list(range(1, FOLDS + 1)), sizes, NESTEROV.epochs)


SETTINGS = (ADAM, *(TrainConfig(batch_size=n) for n in CV_BATCH_SIZES))
SETTING_SCHEMA = (
    "setting int, optimizer string, dropout double, batch_size int, n long, val_loss double, val_accuracy double, chosen boolean"
)


def compare_settings(rows: DataFrame, settings: Sequence[TrainConfig], folds: int = FOLDS, max_train_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """Cross-validate every setting on the same folds of ``rows`` and mark the one with the lowest held-out loss.

    Each pair of setting and fold is a network of its own with fresh weights;
    all train side by side.  The first of equal settings is chosen.
    """
    runs = [
        Run(i * folds + fold - 1, val_fold=fold, config=setting) for i, setting in enumerate(settings) for fold in range(1, folds + 1)
    ]
    result = train_network(rows, settings[0], runs, max_train_rows=max_train_rows, validate_every_epoch=False)
    ends = result.history.sort_values("epoch").groupby("run").tail(1)
    sums = ends.groupby(ends["run"] // folds)[["n_val", "val_loss_sum", "val_correct"]].sum()
    losses = [loss / n if n else None for n, loss in zip(sums["n_val"], sums["val_loss_sum"], strict=True)]
    best = min((loss, i) for i, loss in enumerate(losses) if loss is not None)[1] if any(sums["n_val"]) else 0
    out = [
        (i + 1, "adam" if s.optimizer == "adam" else "sgd", s.dropout, s.batch_size, int(n), losses[i], correct / n if n else None, i == best)
        for i, (s, n, correct) in enumerate(zip(settings, sums["n_val"], sums["val_correct"], strict=True))
    ]
    return rows.sparkSession.createDataFrame(out, SETTING_SCHEMA)


def select_training_settings(spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """Held-out loss and accuracy of six training settings over the feature rows, and the best of them."""
    rows = assign_folds(feature_matrix(spark, data_dir), "review_id", FOLDS)
    return compare_settings(rows, SETTINGS, max_train_rows=max_train_rows)


def _register_candidate(spark: SparkSession, data_dir: str, max_train_rows: int) -> tuple[ModelRegistry, int]:
    """Train on every feature row (batch 30) and register the weights; the registry and the new version."""
    versions, weights = _registry_inputs(spark, data_dir)
    registry = ModelRegistry.create(spark, versions, weights)
    rows = feature_matrix(spark, data_dir).filter(F.col("label").isNotNull())
    result = train_network(rows, TrainConfig(batch_size=30), [Run(0)], max_train_rows=max_train_rows)
    layers = layers_to_rows(spark, layer_rows(result.params(0)))
    return registry, registry.register(MODEL_NAME, layers, description="nesterov sgd, dropout 0.3, all feature rows")


def register_trained_model(spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """Train on every feature row and register the weights as a new version; its layer rows."""
    registry, version = _register_candidate(spark, data_dir, max_train_rows)
    return registry.layer_rows(MODEL_NAME, version)


RELEASE_SCHEMA = (
    "role string, version long, test_n long, loss double, accuracy double, probe_probability double, stage string"
)


def release_if_better(spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """Train a candidate on the train split and make it Production only if it does better on the test split.

    Both models score the same test rows and the probe vector before any stage
    changes.  The candidate is released if its loss is lower and its answer to
    the probe is a finite number.
    """
    registry, candidate = _register_candidate(spark, data_dir, max_train_rows)
    production = registry.production_version(MODEL_NAME)
    weights = registry.weights()
    test = to_feature_matrix(feature_scores(spark, data_dir, "test")).checkpoint(eager=True)
    probe = spark.createDataFrame([(PROBE,)], "features array<double>")
    found = {}
    for role, version in (("production", production), ("candidate", candidate)):
        metrics = score_with_version(test, weights, MODEL_NAME, version).agg(*loss_accuracy_columns()).first()
        answer = score_with_version(probe, weights, MODEL_NAME, version).first().probability
        found[role] = (version, int(metrics.n), metrics.loss, metrics.accuracy, answer)
    old, new = found["production"], found["candidate"]
    better = bool(new[1]) and new[2] < old[2] and new[4] is not None and math.isfinite(new[4])
    if better:
        registry.promote(MODEL_NAME, candidate)
    stages = {r.version: r.stage for r in registry.versions().filter(F.col("model_name") == MODEL_NAME).select("version", "stage").collect()}
    return spark.createDataFrame([(role, *values, stages[values[0]]) for role, values in found.items()], RELEASE_SCHEMA)


def classify_unlabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A class from the Production model for every review whose latest delivery has no label of 0 or 1."""
    versions, weights = _registry_inputs(spark, data_dir)
    version = resolve_production(versions, weights)
    labelled = F.coalesce(F.col("label").isin(0, 1), F.lit(False))
    docs = decoded_current_reviews(spark, data_dir).filter(~labelled)
    scores = score_sentiment(docs, SentimentRules.from_tables(spark, data_dir), keys=["review_id"], carry=["movie_id", "split"])
    rows = scores.select("review_id", "movie_id", "split", F.array(*SCORE_COLUMNS).alias("features"))
    return score_with_version(rows, weights, MODEL_NAME, version).select(
        "review_id", "movie_id", "split", F.lit(version).cast("long").alias("version"), "probability", "predicted"
    )


RETRAIN_SCHEMA = "role string, version bigint, holdout_n bigint, loss double, accuracy double, promoted boolean"


def retrain_on_drift(spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS) -> DataFrame:
    """When served features drift, refit the Production model on recent labelled requests.

    The candidate starts from the Production weights and trains on the
    non-holdout part of the current window's labelled requests; both models
    are scored on the holdout.  The candidate is registered as a new version
    and promoted only if its holdout loss is lower.
    """
    from reelsense.operators.training import initial_state, params_from_layers
    from reelsense.plans import serving

    drift = serving.detect_drift(spark, data_dir)
    if drift.filter(F.col("drifted")).limit(1).count() == 0:
        return spark.createDataFrame([], RETRAIN_SCHEMA)
    versions, weights = _registry_inputs(spark, data_dir)
    registry = ModelRegistry.create(spark, versions, weights)
    prod_version = registry.production_version(MODEL_NAME)
    current = serving.labelled_requests(spark, data_dir).filter(
        F.col("reason").isNull()
        & F.col("label").isNotNull()
        & serving.in_window(F.col("ts"), serving.CURRENT_START, serving.CURRENT_END)
    )
    rows = assign_holdout(current.select("request_id", "features", "label"), "request_id")
    rows = rows.withColumn("fold", F.col("is_holdout").cast("int")).drop("is_holdout").checkpoint(eager=True)
    layers = {int(r.layer): (r.weights, r.bias) for r in registry.layer_rows(MODEL_NAME, prod_version).collect()}
    cfg = TrainConfig(batch_size=30)
    start = {0: initial_state(cfg, 0, params_from_layers(layers))}
    result = train_network(rows, cfg, [Run(0, val_fold=1)], key="request_id", init=start, max_train_rows=max_train_rows)
    candidate_version = registry.register(
        MODEL_NAME, layers_to_rows(spark, layer_rows(result.params(0))), description="retrained after drift"
    )
    holdout = rows.filter(F.col("fold") == 1)

    def evaluate(version: int) -> tuple[int, float | None, float | None]:
        scored = score_with_version(holdout, registry.weights(), MODEL_NAME, version)
        r = scored.agg(*loss_accuracy_columns()).collect()[0]
        return int(r.n), r.loss, r.accuracy

    prod_n, prod_loss, prod_acc = evaluate(prod_version)
    cand_n, cand_loss, cand_acc = evaluate(candidate_version)
    promoted = cand_loss is not None and prod_loss is not None and cand_loss < prod_loss
    if promoted:
        registry.promote(MODEL_NAME, candidate_version)
    return spark.createDataFrame(
        [
            ("production", prod_version, prod_n, prod_loss, prod_acc, False),
            ("candidate", candidate_version, cand_n, cand_loss, cand_acc, bool(promoted)),
        ],
        RETRAIN_SCHEMA,
    )
