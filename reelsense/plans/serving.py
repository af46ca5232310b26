"""Serving-side jobs over the request log and the labels that arrive later.

Requests are validated once, scored with the version that served them, joined
to their final label, and cut by client, day and version for monitoring and
drift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.network import bce
from reelsense.functions.text import utc_day
from reelsense.operators.calibration import calibration_steps
from reelsense.operators.dedupe import distinct_requests
from reelsense.operators.drift import SCORE_FEATURES, bin_counts, drift_starts, psi
from reelsense.operators.scoring import score_served, score_with_every_version, score_with_version, with_known_version
from reelsense.operators.validation import request_reason
from reelsense.sources.tables import read_table

UTC = dt.timezone.utc
BASELINE_START = dt.datetime(2026, 1, 1, tzinfo=UTC)
BASELINE_END = dt.datetime(2026, 2, 1, tzinfo=UTC)
CURRENT_START = dt.datetime(2026, 3, 2, tzinfo=UTC)
CURRENT_END = dt.datetime(2026, 4, 1, tzinfo=UTC)
LATE_LABEL_DAYS = 7
PERCENTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def checked_requests(spark: SparkSession, data_dir: str, rows: Column | None = None) -> DataFrame:
    """Each logged request once, with its failing check (``reason``) and, if scorable, its score.

    ``rows`` picks requests by their own columns; copies are equal in them, so the scan can filter.

    The served version's weights are unrolled into literal arithmetic (the
    registry is small and size-checked), so validation and scoring add no
    join and stay inside code generation.
    """
    requests = read_table(spark, data_dir, "scoring_requests")
    requests = distinct_requests(requests if rows is None else requests.filter(rows))
    weights = read_table(spark, data_dir, "model_weights")
    checked = with_known_version(requests, weights).withColumn("reason", request_reason(F.col("_known"))).drop("_known")
    safe = checked.withColumn("features", F.when(F.col("reason").isNull(), F.col("features")))
    scored = score_served(safe, weights, "features")
    return scored.withColumn(
        "predicted", F.when(F.col("reason").isNull(), (F.col("probability") > 0.5).cast("int"))
    ).withColumn("probability", F.when(F.col("reason").isNull(), F.col("probability")))


def score_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scorable request scored with the weights of the version that served it."""
    return checked_requests(spark, data_dir).filter(F.col("reason").isNull()).select(
        "request_id", "ts", "model_version", "probability", "predicted"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of unscorable requests, each with the first check it fails."""
    return checked_requests(spark, data_dir).filter(F.col("reason").isNotNull()).select(
        "request_id", "ts", "model_version", "reason"
    )


def clean_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label feedback with exact repeats once and null labels dropped."""
    feedback = read_table(spark, data_dir, "label_feedback")
    return feedback.dropDuplicates(["request_id", "received_at"]).filter(F.col("label").isNotNull())


def final_labels(feedback: DataFrame) -> DataFrame:
    """Per request: the label with the greatest received_at (the larger label on a tie)."""
    latest = F.max_by(F.struct("label", "received_at"), F.struct("received_at", "label"))
    return feedback.groupBy("request_id").agg(
        latest.alias("_last"),
        F.count(F.lit(1)).alias("n_labels"),
        (F.min("label") != F.max("label")).alias("conflicting"),
        F.min("received_at").alias("first_received_at"),
    ).select(
        "request_id",
        F.col("_last.label").alias("label"),
        F.col("_last.received_at").alias("received_at"),
        "n_labels",
        "conflicting",
        "first_received_at",
    )


def labelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored requests with the label each one ends with; unlabelled requests have a null label."""
    labels = final_labels(clean_feedback(spark, data_dir)).select("request_id", "label")
    return checked_requests(spark, data_dir).join(labels, "request_id", "left")


def dedupe_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final label per labelled request, flagging conflicts and labels for unknown requests."""
    labels = final_labels(clean_feedback(spark, data_dir))
    known = read_table(spark, data_dir, "scoring_requests").select("request_id").distinct().withColumn("_known", F.lit(True))
    return labels.join(known, "request_id", "left").select(
        "request_id", "label", "received_at", "n_labels", "conflicting", F.col("_known").isNull().alias("orphan")
    )


def client_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, invalid requests and positive rate per client and UTC day."""
    checked = checked_requests(spark, data_dir)
    return checked.groupBy("client_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("reason").alias("invalid"),
        F.avg("predicted").alias("positive_rate"),
    )


def monitor_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and served version: volume, invalid share, positive rate, loss and accuracy."""
    rows = labelled_requests(spark, data_dir)
    ok = F.col("reason").isNull()
    has_label = ok & F.col("label").isNotNull()
    return rows.groupBy(utc_day("ts").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("reason").alias("invalid"),
        F.avg("predicted").alias("positive_rate"),
        F.count(F.when(has_label, 1)).alias("labelled"),
        F.avg(F.when(has_label, bce(F.col("label"), F.col("probability")))).alias("loss"),
        F.avg(F.when(has_label, (F.col("predicted") == F.col("label")).cast("double"))).alias("accuracy"),
    )


def _scored_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_requests(spark, data_dir).filter(F.col("reason").isNull() & F.col("label").isNotNull())


def metrics_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and loss of each served version over its labelled requests."""
    rows = _scored_labelled(spark, data_dir)
    y, p = F.col("label"), F.col("predicted")

    def cell(a: int, b: int) -> Column:
        return F.count(F.when((y == a) & (p == b), 1))

    return rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        cell(0, 0).alias("tn"),
        cell(0, 1).alias("fp"),
        cell(1, 0).alias("fn"),
        cell(1, 1).alias("tp"),
        F.avg((p == y).cast("double")).alias("accuracy"),
        F.avg(bce(y, F.col("probability"))).alias("loss"),
    )


def calibrate_served_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each served probability turned out positive, as rising steps per model version."""
    return calibration_steps(_scored_labelled(spark, data_dir), "model_version")


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day: labelled share, late and early first labels, relabelled requests."""
    requests = distinct_requests(read_table(spark, data_dir, "scoring_requests")).select("request_id", "ts")
    labels = final_labels(clean_feedback(spark, data_dir)).select("request_id", "first_received_at", "conflicting")
    rows = requests.join(labels, "request_id", "left")
    first, ts = F.unix_micros("first_received_at"), F.unix_micros("ts")
    return (
        rows.groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("first_received_at").alias("labelled"),
            F.count(F.when(first - ts > F.lit(LATE_LABEL_DAYS * 86_400_000_000), 1)).alias("late"),
            F.count(F.when(first < ts, 1)).alias("early"),
            F.count(F.when(F.col("conflicting"), 1)).alias("relabelled"),
        )
        .select("day", "requests", "labelled", (F.col("labelled") / F.col("requests")).alias("coverage"), "late", "early", "relabelled")
    )


def in_window(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def feature_columns(vector: str = "features") -> dict[str, tuple[Column, float, float]]:
    return {name: (F.get(F.col(vector), pos), lo, hi) for name, (pos, lo, hi) in SCORE_FEATURES.items()}


def scorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_requests(spark, data_dir).filter(F.col("reason").isNull())


def _window_bins(spark: SparkSession, data_dir: str, features: dict, by: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Bin counts of the baseline and of the current window, from one pass over the requests of both."""
    base, current = (in_window(F.col("ts"), *w) for w in ((BASELINE_START, BASELINE_END), (CURRENT_START, CURRENT_END)))
    windows = F.filter(F.array(F.when(base, 0), F.when(current, 1)), lambda w: w.isNotNull())
    rows = checked_requests(spark, data_dir, base | current).filter(F.col("reason").isNull())
    rows = rows.withColumn("in_window", F.explode(windows))
    counts = bin_counts(rows, features, [*by, "in_window"]).checkpoint(eager=True)
    return tuple(counts.filter(F.col("in_window") == i).drop("in_window") for i in (0, 1))


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each served feature: the last 30 days of requests against January 2026."""
    return psi(*_window_bins(spark, data_dir, feature_columns()))


def find_drift_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each served feature began to drift, so that retraining can start from it."""
    rows = scorable_requests(spark, data_dir).withColumn("day", utc_day("ts"))
    return drift_starts(bin_counts(rows, feature_columns(), ["day"]).checkpoint(eager=True))


def drift_train_vs_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each feature between the training feature rows and the last 30 days of requests."""
    from reelsense.plans.features import feature_scores

    train = feature_scores(spark, data_dir).select(
        F.array("sentiment_neg", "sentiment_neu", "sentiment_pos", "sentiment_compound").alias("features")
    )
    rows = scorable_requests(spark, data_dir).select("ts", "features")
    cols = feature_columns()
    base = bin_counts(train, cols)
    cur = bin_counts(rows.filter(in_window(F.col("ts"), CURRENT_START, CURRENT_END)), cols)
    return psi(base, cur)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of served probabilities per version, last 30 days against January 2026."""
    bins = _window_bins(spark, data_dir, {"probability": (F.col("probability"), 0.0, 1.0)}, ("model_version",))
    return psi(*bins, by=["model_version"]).drop("feature")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version scored on all labelled requests: loss, accuracy, agreement with Production."""
    from reelsense.sources.registry import MODEL_NAME, PRODUCTION

    versions = read_table(spark, data_dir, "model_versions")
    weights = read_table(spark, data_dir, "model_weights")
    prod = versions.filter((F.col("model_name") == MODEL_NAME) & (F.col("stage") == PRODUCTION)).select("version").collect()
    if len(prod) != 1:
        raise ValueError(f"{MODEL_NAME} has {len(prod)} Production versions")
    prod_version = int(prod[0].version)
    rows = _scored_labelled(spark, data_dir).select("request_id", "features", "label")
    with_prod = score_with_version(rows, weights, MODEL_NAME, prod_version, strict=False)
    with_prod = with_prod.withColumnRenamed("predicted", "prod_predicted").drop("probability")
    scored = score_with_every_version(with_prod, weights)
    stages = versions.select("model_name", "version", "stage")
    return (
        scored.groupBy("model_name", "version")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(bce(F.col("label"), F.col("probability"))).alias("loss"),
            F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.col("predicted") == F.col("prod_predicted")).cast("double")).alias("agreement"),
        )
        .join(stages, ["model_name", "version"], "left")
        .select("version", "stage", "n", "loss", "accuracy", "agreement")
    )


def serving_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: requests, missing latencies, nearest-rank p50 and p95, and the maximum.

    ``percentile_disc`` keeps a count per distinct latency value, so its
    memory grows with the number of distinct latencies, not with requests.
    """
    rows = distinct_requests(read_table(spark, data_dir, "scoring_requests")).select("ts", "latency_ms")
    return rows.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("latency_ms").isNull(), 1)).alias("missing_latency"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency_ms)").cast("long").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").cast("long").alias("p95_ms"),
        F.max("latency_ms").alias("max_ms"),
    )


def approx_latency_quantiles_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per client from bounded, mergeable sketches."""
    rows = distinct_requests(read_table(spark, data_dir, "scoring_requests")).filter(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "client_id",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p95"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_distinct_requests_by_client_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct request ids per client and UTC day, from the raw log."""
    rows = read_table(spark, data_dir, "scoring_requests")
    return rows.groupBy("client_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("request_id", DISTINCT_RSD).alias("distinct_requests"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).

FINAL_FEEDBACK_SQL = """
WITH f AS (SELECT DISTINCT ON (request_id, received_at) * FROM label_feedback WHERE label IS NOT NULL),
agg AS (
    SELECT request_id, arg_max(label, (received_at, label)) AS label, max(received_at) AS received_at,
           count(*) AS n_labels, min(label) <> max(label) AS conflicting
    FROM f GROUP BY request_id
)
SELECT agg.*, request_id NOT IN (SELECT request_id FROM scoring_requests) AS orphan FROM agg
"""

LABEL_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, ts FROM scoring_requests),
f AS (
    SELECT request_id, min(received_at) AS first_at, min(label) <> max(label) AS relabelled
    FROM (SELECT DISTINCT ON (request_id, received_at) * FROM label_feedback WHERE label IS NOT NULL)
    GROUP BY request_id
)
SELECT CAST(timezone('UTC', r.ts) AS DATE) AS day, count(*) AS requests, count(f.first_at) AS labelled,
       count(f.first_at) / count(*) AS coverage,
       count(*) FILTER (WHERE f.first_at > r.ts + INTERVAL 7 DAY) AS late,
       count(*) FILTER (WHERE f.first_at < r.ts) AS early,
       count(*) FILTER (WHERE f.relabelled) AS relabelled
FROM r LEFT JOIN f USING (request_id) GROUP BY 1
"""

SERVING_LATENCY_DAILY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE latency_ms IS NULL) AS missing_latency,
       quantile_disc(latency_ms, 0.5) AS p50_ms, quantile_disc(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms
FROM (SELECT DISTINCT ON (request_id) * FROM scoring_requests) GROUP BY 1
"""

REQUEST_CHECKS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
known AS (
    SELECT model_name, version FROM model_weights GROUP BY model_name, version
    HAVING count(DISTINCT layer) FILTER (WHERE layer IN (1, 2, 3)) = 3
)
SELECT r.request_id, r.ts, r.model_version, CASE
    WHEN features IS NULL THEN 'null_features'
    WHEN len(features) <> 4 THEN 'wrong_width'
    WHEN list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non_finite'
    WHEN known.version IS NULL THEN 'unknown_version'
END AS reason
FROM r LEFT JOIN known ON r.model_name = known.model_name AND r.model_version = known.version
"""

UNSCORABLE_REQUESTS_SQL = f"SELECT * FROM ({REQUEST_CHECKS_SQL}) WHERE reason IS NOT NULL"

FEATURE_DRIFT_SQL = f"""
WITH ok AS (
    SELECT c.ts, r.features FROM ({REQUEST_CHECKS_SQL}) c JOIN (SELECT DISTINCT ON (request_id) * FROM scoring_requests) r
    USING (request_id) WHERE c.reason IS NULL
),
feats(feature, pos, lo, hi) AS (VALUES ('neg', 1, 0.0, 1.0), ('neu', 2, 0.0, 1.0), ('pos', 3, 0.0, 1.0), ('compound', 4, -1.0, 1.0)),
vals AS (
    SELECT feature, CASE WHEN ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 'b'
                         WHEN ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'c' END AS side,
           least(greatest(floor((CAST(features[pos] AS DECIMAL(38, 18)) - lo) * 10 / (hi - lo)), 0), 9) AS bin
    FROM ok, feats
),
counts AS (SELECT feature, side, bin, count(*) AS n FROM vals WHERE side IS NOT NULL GROUP BY ALL),
totals AS (SELECT feature, side, sum(n) AS total FROM counts GROUP BY ALL),
grid AS (SELECT feature, bin FROM (SELECT DISTINCT feature FROM counts), range(10) t(bin)),
shares AS (
    SELECT g.feature, g.bin,
           greatest(coalesce(b.n, 0) / tb.total, 1e-6) AS bs, greatest(coalesce(c.n, 0) / tc.total, 1e-6) AS cs,
           tb.total AS baseline_n, tc.total AS current_n
    FROM grid g
    JOIN totals tb ON tb.feature = g.feature AND tb.side = 'b'
    JOIN totals tc ON tc.feature = g.feature AND tc.side = 'c'
    LEFT JOIN counts b ON b.feature = g.feature AND b.bin = g.bin AND b.side = 'b'
    LEFT JOIN counts c ON c.feature = g.feature AND c.bin = g.bin AND c.side = 'c'
)
SELECT feature, sum((cs - bs) * ln(cs / bs)) AS psi, sum((cs - bs) * ln(cs / bs)) >= 0.2 AS drifted,
       CAST(any_value(baseline_n) AS BIGINT) AS baseline_n, CAST(any_value(current_n) AS BIGINT) AS current_n
FROM shares GROUP BY feature
"""

SCORED_REQUESTS_SQL = f"""
WITH ok AS (
    SELECT r.* FROM (SELECT DISTINCT ON (request_id) * FROM scoring_requests) r
    JOIN ({REQUEST_CHECKS_SQL}) c USING (request_id) WHERE c.reason IS NULL
),
cells AS (
    SELECT model_name, version, layer, activation, i, j, weights[i][j] AS w, bias[j] AS b
    FROM model_weights, range(1, len(weights) + 1) a(i), range(1, len(bias) + 1) b(j)
),
x0 AS (SELECT request_id, model_name, model_version AS version, k AS i, features[k] AS v FROM ok, range(1, 5) t(k)),
h1 AS (
    SELECT x.request_id, x.model_name, x.version, c.j AS i,
           greatest(sum(x.v * c.w) + any_value(c.b), 0) AS v
    FROM x0 x JOIN cells c ON c.model_name = x.model_name AND c.version = x.version AND c.layer = 1 AND c.i = x.i
    GROUP BY ALL
),
h2 AS (
    SELECT x.request_id, x.model_name, x.version, c.j AS i,
           greatest(sum(x.v * c.w) + any_value(c.b), 0) AS v
    FROM h1 x JOIN cells c ON c.model_name = x.model_name AND c.version = x.version AND c.layer = 2 AND c.i = x.i
    GROUP BY ALL
),
out AS (
    SELECT x.request_id, 1 / (1 + exp(-(sum(x.v * c.w) + any_value(c.b)))) AS probability
    FROM h2 x JOIN cells c ON c.model_name = x.model_name AND c.version = x.version AND c.layer = 3 AND c.i = x.i
    GROUP BY x.request_id
)
SELECT ok.request_id, ok.ts, ok.model_version, out.probability, CAST(out.probability > 0.5 AS INTEGER) AS predicted
FROM ok JOIN out USING (request_id)
"""

CLIENT_DAILY_USAGE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
c AS ({REQUEST_CHECKS_SQL}),
s AS ({SCORED_REQUESTS_SQL})
SELECT r.client_id, CAST(timezone('UTC', r.ts) AS DATE) AS day, count(*) AS requests,
       count(c.reason) AS invalid, avg(s.predicted) AS positive_rate
FROM r JOIN c USING (request_id) LEFT JOIN s USING (request_id)
GROUP BY 1, 2
"""

SERVED_VERSION_METRICS_SQL = f"""
WITH s AS ({SCORED_REQUESTS_SQL}),
l AS (SELECT request_id, label FROM ({FINAL_FEEDBACK_SQL}))
SELECT s.model_version, count(*) AS n,
       count(*) FILTER (WHERE l.label = 0 AND s.predicted = 0) AS tn,
       count(*) FILTER (WHERE l.label = 0 AND s.predicted = 1) AS fp,
       count(*) FILTER (WHERE l.label = 1 AND s.predicted = 0) AS fn,
       count(*) FILTER (WHERE l.label = 1 AND s.predicted = 1) AS tp,
       avg(CAST(s.predicted = l.label AS DOUBLE)) AS accuracy,
       avg(-(l.label * ln(least(greatest(s.probability, 1e-7), 1 - 1e-7))
             + (1 - l.label) * ln(1 - least(greatest(s.probability, 1e-7), 1 - 1e-7)))) AS loss
FROM s JOIN l USING (request_id)
GROUP BY s.model_version
"""

DAILY_VERSION_MONITOR_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
c AS ({REQUEST_CHECKS_SQL}),
s AS ({SCORED_REQUESTS_SQL}),
l AS (SELECT request_id, label FROM ({FINAL_FEEDBACK_SQL})),
j AS (
    SELECT r.ts, r.model_version, c.reason, s.probability, s.predicted,
           CASE WHEN s.request_id IS NOT NULL THEN l.label END AS label
    FROM r JOIN c USING (request_id) LEFT JOIN s USING (request_id) LEFT JOIN l USING (request_id)
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, model_version, count(*) AS requests, count(reason) AS invalid,
       avg(predicted) AS positive_rate, count(label) AS labelled,
       avg(CASE WHEN label IS NOT NULL THEN -(label * ln(least(greatest(probability, 1e-7), 1 - 1e-7))
             + (1 - label) * ln(1 - least(greatest(probability, 1e-7), 1 - 1e-7))) END) AS loss,
       avg(CASE WHEN label IS NOT NULL THEN CAST(predicted = label AS DOUBLE) END) AS accuracy
FROM j GROUP BY 1, 2
"""

PREDICTION_DRIFT_SQL = f"""
WITH s AS ({SCORED_REQUESTS_SQL}),
vals AS (
    SELECT model_version,
           CASE WHEN ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 'b'
                WHEN ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'c' END AS side,
           least(greatest(floor(CAST(probability AS DECIMAL(38, 18)) * 10), 0), 9) AS bin
    FROM s
),
counts AS (SELECT model_version, side, bin, count(*) AS n FROM vals WHERE side IS NOT NULL GROUP BY ALL),
totals AS (SELECT model_version, side, sum(n) AS total FROM counts GROUP BY ALL),
versions AS (
    SELECT model_version FROM totals GROUP BY model_version HAVING count(DISTINCT side) = 2
),
grid AS (SELECT model_version, bin FROM versions, range(10) t(bin)),
shares AS (
    SELECT g.model_version, g.bin,
           greatest(coalesce(b.n, 0) / tb.total, 1e-6) AS bs, greatest(coalesce(c.n, 0) / tc.total, 1e-6) AS cs,
           tb.total AS baseline_n, tc.total AS current_n
    FROM grid g
    JOIN totals tb ON tb.model_version = g.model_version AND tb.side = 'b'
    JOIN totals tc ON tc.model_version = g.model_version AND tc.side = 'c'
    LEFT JOIN counts b ON b.model_version = g.model_version AND b.bin = g.bin AND b.side = 'b'
    LEFT JOIN counts c ON c.model_version = g.model_version AND c.bin = g.bin AND c.side = 'c'
)
SELECT model_version, sum((cs - bs) * ln(cs / bs)) AS psi, sum((cs - bs) * ln(cs / bs)) >= 0.2 AS drifted,
       CAST(any_value(baseline_n) AS BIGINT) AS baseline_n, CAST(any_value(current_n) AS BIGINT) AS current_n
FROM shares GROUP BY model_version
"""

VERSION_COMPARISON_SQL = f"""
WITH s AS ({SCORED_REQUESTS_SQL}),
l AS (SELECT request_id, label FROM ({FINAL_FEEDBACK_SQL})),
ok AS (
    SELECT r.request_id, r.model_name, r.features, l.label
    FROM (SELECT DISTINCT ON (request_id) * FROM scoring_requests) r
    JOIN s USING (request_id) JOIN l USING (request_id)
),
complete AS (
    SELECT model_name, version FROM model_weights GROUP BY model_name, version
    HAVING count(DISTINCT layer) FILTER (WHERE layer IN (1, 2, 3)) = 3
),
cells AS (
    SELECT w.model_name, w.version, w.layer, w.activation, i, j, w.weights[i][j] AS w, w.bias[j] AS b
    FROM model_weights w JOIN complete USING (model_name, version), range(1, len(w.weights) + 1) a(i), range(1, len(w.bias) + 1) b(j)
),
x0 AS (SELECT request_id, model_name, k AS i, features[k] AS v FROM ok, range(1, 5) t(k)),
h1 AS (
    SELECT x.request_id, c.model_name, c.version, c.j AS i, greatest(sum(x.v * c.w) + any_value(c.b), 0) AS v
    FROM x0 x JOIN cells c ON c.model_name = x.model_name AND c.layer = 1 AND c.i = x.i
    GROUP BY ALL
),
h2 AS (
    SELECT x.request_id, x.model_name, x.version, c.j AS i, greatest(sum(x.v * c.w) + any_value(c.b), 0) AS v
    FROM h1 x JOIN cells c ON c.model_name = x.model_name AND c.version = x.version AND c.layer = 2 AND c.i = x.i
    GROUP BY ALL
),
out AS (
    SELECT x.request_id, x.model_name, x.version, 1 / (1 + exp(-(sum(x.v * c.w) + any_value(c.b)))) AS p
    FROM h2 x JOIN cells c ON c.model_name = x.model_name AND c.version = x.version AND c.layer = 3 AND c.i = x.i
    GROUP BY ALL
),
prod AS (
    SELECT request_id, CAST(p > 0.5 AS INTEGER) AS prod_pred FROM out
    WHERE model_name = 'sentiment_classifier' AND version = (
        SELECT version FROM model_versions WHERE model_name = 'sentiment_classifier' AND stage = 'Production'
    )
)
SELECT out.version, mv.stage, count(*) AS n,
       avg(-(l.label * ln(least(greatest(out.p, 1e-7), 1 - 1e-7)) + (1 - l.label) * ln(1 - least(greatest(out.p, 1e-7), 1 - 1e-7)))) AS loss,
       avg(CAST(CAST(out.p > 0.5 AS INTEGER) = l.label AS DOUBLE)) AS accuracy,
       avg(CAST(CAST(out.p > 0.5 AS INTEGER) = prod.prod_pred AS DOUBLE)) AS agreement
FROM out JOIN l USING (request_id) JOIN prod USING (request_id)
LEFT JOIN model_versions mv ON mv.model_name = out.model_name AND mv.version = out.version
GROUP BY out.version, mv.stage
"""
