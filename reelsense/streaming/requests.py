"""Stream jobs over the request log and the label feedback.

* hourly request volume by event time, with a one-day watermark;
* de-duplication of repeated log rows within a one-hour arrival window;
* the join of requests with labels that arrive within seven days;
* daily accuracy of the served model from that join;
* daily feature drift by arrival day against a fixed baseline.

Aggregates that must include windows still open when the input ends are
kept as per-batch partial sums (written exactly once per batch) and
finished with a batch aggregate over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.network import bce
from reelsense.functions.text import utc_day
from reelsense.operators.drift import bin_counts, psi
from reelsense.operators.scoring import score_served, with_known_version
from reelsense.operators.validation import request_reason
from reelsense.sources.tables import read_stream_table
from reelsense.streaming.reviews import StreamPaths
from reelsense.streaming.sinks import latest_per_key, read_batches, run_available, write_batch

VOLUME_WATERMARK = "24 hours"
DEDUPE_WINDOW = "1 hour"
LABEL_WINDOW_DAYS = 7
# Exact repeats share their arrival time; this delay only bounds that state.
REPEAT_DELAY = "1 hour"
REQUEST_COLUMNS = ("request_id", "ts", "logged_at", "client_id", "model_name", "model_version", "features", "latency_ms")
REQUEST_SCHEMA = (
    "request_id bigint, ts timestamp, logged_at timestamp, client_id string, model_name string, "
    "model_version bigint, features array<double>, latency_ms bigint"
)


def request_volume_stream(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Requests per UTC hour of ``ts``; rows more than a day behind the newest ``ts`` may be dropped.

    The windowed count runs in update mode, so windows still open when the
    input ends are reported too; each batch's updates are kept and the last
    update of every window is its count.
    """
    updates = paths.part("updates")
    stream = read_stream_table(spark, landing, "scoring_requests", max_files)
    counts = (
        stream.withWatermark("ts", VOLUME_WATERMARK)
        .groupBy(F.window("ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), "requests")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    run_available(counts, paths.checkpoint, handle, "request_volume", output_mode="update")
    rows = read_batches(spark, updates, "window_start timestamp, requests bigint")
    return latest_per_key(rows, ["window_start"], ["requests"])


def dedupe_requests_stream(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """The first arrival of each request_id; repeats within an hour of it are always dropped."""
    out = paths.part("requests")
    stream = read_stream_table(spark, landing, "scoring_requests", max_files)
    first = stream.withWatermark("logged_at", DEDUPE_WINDOW).dropDuplicatesWithinWatermark(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*REQUEST_COLUMNS), out, batch_id)

    run_available(first, paths.checkpoint, handle, "dedupe_requests")
    return read_batches(spark, out, REQUEST_SCHEMA).drop("batch")


def _label_stream(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    stream = read_stream_table(spark, landing, "label_feedback", max_files)
    return (
        stream.select("request_id", "label", "received_at")
        .filter(F.col("label").isNotNull())
        .withWatermark("received_at", REPEAT_DELAY)
        .dropDuplicates(["request_id", "received_at"])
    )


def joined_feedback(
    spark: SparkSession,
    requests_landing: str,
    labels_landing: str,
    max_files: int | None = None,
    columns: Sequence[str] = REQUEST_COLUMNS,
) -> DataFrame:
    """Request and label streams joined when the label arrives within seven days of the request.

    Of the requests only ``columns`` are read, shuffled and kept in state; they
    include ``request_id`` and ``ts``.

    The request side's watermark trails its event time by a day and the label
    side's by an hour; with the time bound in the join condition, Spark drops
    join state once no future row can match it.  A request logged more than a
    day after its event time may arrive behind the watermark and be skipped.
    """
    # Exact repeats share ts as well, so (request_id, ts) de-duplicates under the
    # same event-time watermark that bounds the join state.
    requests = (
        read_stream_table(spark, requests_landing, "scoring_requests", max_files)
        .select(*columns)
        .withWatermark("ts", VOLUME_WATERMARK)
        .dropDuplicates(["request_id", "ts"])
    )
    labels = _label_stream(spark, labels_landing, max_files).withColumnRenamed("request_id", "label_request_id")
    cond = (
        (F.col("request_id") == F.col("label_request_id"))
        & (F.col("received_at") >= F.col("ts"))
        & (F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {LABEL_WINDOW_DAYS} DAYS"))
    )
    return requests.join(labels, cond, "inner")


def join_feedback_stream(
    spark: SparkSession, requests_landing: str, labels_landing: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Matching (request, label) pairs: request_id, ts, model_version, label, received_at."""
    out = paths.part("pairs")
    columns = ("request_id", "ts", "model_version")
    pairs = joined_feedback(spark, requests_landing, labels_landing, max_files, columns).select(*columns, "label", "received_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_available(pairs, paths.checkpoint, handle, "join_feedback")
    schema = "request_id bigint, ts timestamp, model_version bigint, label bigint, received_at timestamp"
    return read_batches(spark, out, schema).drop("batch")


def _scored(stream: DataFrame, weights: DataFrame) -> DataFrame:
    """Stream rows with their failing check and, when scorable, the served version's probability."""
    checked = with_known_version(stream, weights).withColumn("reason", request_reason(F.col("_known"))).drop("_known")
    safe = checked.withColumn("features", F.when(F.col("reason").isNull(), F.col("features")))
    return score_served(safe, weights, "features")


def monitor_accuracy_stream(
    spark: SparkSession,
    requests_landing: str,
    labels_landing: str,
    weights: DataFrame,
    paths: StreamPaths,
    max_files: int | None = None,
) -> DataFrame:
    """Daily accuracy and loss per served version from the joined streams.

    Every batch writes partial sums per (UTC day of ts, version); the report
    is their total, so it is complete however the input was batched.
    """
    partial_root = paths.part("partials")
    pairs = _scored(joined_feedback(spark, requests_landing, labels_landing, max_files), weights).filter(
        F.col("reason").isNull()
    )
    predicted = (F.col("probability") > 0.5).cast("long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(utc_day("ts").alias("day"), "model_version").agg(
            F.count(F.lit(1)).alias("labelled"),
            F.sum((predicted == F.col("label")).cast("long")).alias("correct"),
            F.sum(bce(F.col("label"), F.col("probability"))).alias("loss_sum"),
        )
        write_batch(sums, partial_root, batch_id)

    run_available(pairs, paths.checkpoint, handle, "monitor_accuracy")
    parts = read_batches(spark, partial_root, "day date, model_version bigint, labelled bigint, correct bigint, loss_sum double")
    totals = parts.groupBy("day", "model_version").agg(
        F.sum("labelled").alias("labelled"), F.sum("correct").alias("correct"), F.sum("loss_sum").alias("loss_sum")
    )
    return totals.select(
        "day",
        "model_version",
        "labelled",
        (F.col("correct") / F.col("labelled")).alias("accuracy"),
        (F.col("loss_sum") / F.col("labelled")).alias("loss"),
    )


def drift_windows_stream(
    spark: SparkSession,
    landing: str,
    weights: DataFrame,
    baseline_counts: DataFrame,
    features: dict[str, tuple[Column, float, float]],
    paths: StreamPaths,
    max_files: int | None = None,
) -> DataFrame:
    """PSI per UTC day of arrival and feature against fixed baseline bin counts.

    Each batch adds its bin counts, and the report compares each day's totals
    with the baseline.  Repeats are found by comparing a batch with the requests
    that earlier ones took in the same span of time.  So a request counts once
    for its day, however late its file lands.
    """
    partial_root, taken_root = paths.part("bins"), paths.part("taken")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("logged_at"), F.max("logged_at")).first()
        taken = read_batches(spark, taken_root, "request_id bigint, logged_at timestamp")
        taken = taken.filter((F.col("batch") < batch_id) & F.col("logged_at").between(F.lit(first), F.lit(last)))
        new = batch.dropDuplicates(["request_id"]).join(taken.select("request_id"), "request_id", "left_anti").persist()
        write_batch(new.select("request_id", "logged_at"), taken_root, batch_id)
        rows = _scored(new, weights).filter(F.col("reason").isNull()).withColumn("day", utc_day("logged_at"))
        write_batch(bin_counts(rows, features, ["day"]), partial_root, batch_id)
        new.unpersist()

    run_available(read_stream_table(spark, landing, "scoring_requests", max_files), paths.checkpoint, handle, "drift_windows")
    parts = read_batches(spark, partial_root, "day date, feature string, bin int, n bigint")
    current = parts.groupBy("day", "feature", "bin").agg(F.sum("n").alias("n"))
    result = psi(baseline_counts, current, by=["day"])
    return result.select("day", "feature", "psi", "drifted", F.col("current_n").alias("n"))
