"""The feature-table jobs: build, store, read, merge, project, and split it into folds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.functions.text import decode_utf8, sequence_tokens
from reelsense.operators.dedupe import latest_reviews
from reelsense.operators.sentiment import SCORE_COLUMNS, SentimentRules, score_sentiment
from reelsense.operators.splits import holdout_split as assign_holdout
from reelsense.operators.splits import kfold_assign as assign_folds
from reelsense.operators.splits import kfold_assign_exact as assign_exact_folds
from reelsense.operators.validation import training_reason
from reelsense.operators.vocabulary import MAX_LEN, NUM_WORDS, encode_tokens, fit_vocabulary, pad
from reelsense.plans.common import training_reviews
from reelsense.sources.catalog import append_to_table, check_keys, replace_table, table_log
from reelsense.sources.feature_store import (
    FEATURE_COLUMNS,
    FEATURE_DESCRIPTION,
    FEATURE_TABLE,
    read_feature_table as read_stored_features,
    write_feature_table as write_stored_features,
)
from reelsense.sources.registry import MODEL_NAME
from reelsense.sources.tables import read_table

VOCABULARY_SUFFIX = "_vocabulary"
REMOVED_SUFFIX = "_removed"
QUARANTINE_SUFFIX = "_quarantine"
BUILD_COLUMNS = ("review_id", *SCORE_COLUMNS, "labels", "padded_sequences")

# The first build of the live feature table uses deliveries before this instant.
FIRST_BUILD_BEFORE = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
LIVE_TABLE = "default.sentiment_features_live"


def feature_rows(valid: DataFrame, rules: SentimentRules, vocabulary: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """Scores, label and padded ids of valid training rows, one row per review_id.

    ``valid`` holds review_id, decoded text and label, hash-partitioned on
    review_id; both branches and their join reuse that partitioning.
    """
    scores = score_sentiment(valid, rules, keys=["review_id"], text_col="text", carry=["label"])
    tokens = valid.select("review_id", sequence_tokens("text").alias("tokens"))
    ids = encode_tokens(tokens, vocabulary, "review_id", max_len=max_len)
    return scores.join(ids, "review_id").select(
        "review_id",
        *SCORE_COLUMNS,
        F.col("label").alias("labels"),
        pad(F.col("ids"), max_len).alias("padded_sequences"),
    )


def assemble_features(spark: SparkSession, data_dir: str, num_words: int = NUM_WORDS) -> DataFrame:
    """Feature rows of the train split: sentiment scores, label and padded sequences by key."""
    # Materialised once: the vocabulary, the scores and the sequences all read
    # these rows, and the dedupe shuffle behind them runs a single time.
    valid = training_reviews(spark, data_dir).select("review_id", "text", "label").checkpoint(eager=True)
    vocabulary = fit_vocabulary(valid.select("review_id", sequence_tokens("text").alias("tokens")), "review_id", num_words)
    rows = feature_rows(valid, SentimentRules.from_tables(spark, data_dir), vocabulary)
    return rows.select(*FEATURE_COLUMNS)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    name: str = FEATURE_TABLE,
    num_words: int = NUM_WORDS,
    before: dt.datetime | None = None,
) -> DataFrame:
    """Build the keyed feature table from labelled train reviews and replace the stored one.

    Each review's latest delivery is checked; invalid text or labels go to a
    quarantine table with the reason.  The fitted vocabulary is stored as a
    table of its own.  The feature table is replaced only after its keys
    validate.  With ``before``, only deliveries that arrived earlier count.
    """
    reviews = read_table(spark, data_dir, "reviews").filter(F.col("split") == "train")
    if before is not None:
        reviews = reviews.filter(F.col("ingested_at") < F.lit(before))
    # Materialised once in the shared checkpoint folder: the quarantine, the
    # vocabulary, the scores and the sequences all read the checked rows.
    checked = latest_reviews(reviews).withColumn("reason", training_reason()).checkpoint(eager=True)
    replace_table(
        spark,
        name + QUARANTINE_SUFFIX,
        checked.filter(F.col("reason").isNotNull()).select("review_id", "ingested_at", "source_file", "reason"),
        comment="Train reviews left out of the feature table",
    )
    valid = checked.filter(F.col("reason").isNull()).select(
        "review_id", F.coalesce(decode_utf8("text"), F.lit("")).alias("text"), "label"
    )
    vocabulary = fit_vocabulary(valid.select("review_id", sequence_tokens("text").alias("tokens")), "review_id", num_words)
    stored_vocabulary = replace_table(
        spark, name + VOCABULARY_SUFFIX, vocabulary, comment="Word ids of the sequence encoder"
    )
    rows = feature_rows(valid, SentimentRules.from_tables(spark, data_dir), stored_vocabulary)
    return write_stored_features(spark, rows, name).select(*BUILD_COLUMNS)


def write_feature_table(spark: SparkSession, data_dir: str, name: str = FEATURE_TABLE) -> DataFrame:
    """Store the train feature rows under ``name`` (key review_id, with its description)."""
    return write_stored_features(spark, assemble_features(spark, data_dir), name)


def read_feature_table(spark: SparkSession, data_dir: str, name: str = FEATURE_TABLE) -> DataFrame:
    """Build and store the feature table, then read it back by the same name."""
    build_feature_table(spark, data_dir, name)
    return read_stored_features(spark, name)


def to_feature_matrix(features: DataFrame) -> DataFrame:
    """review_id, features [neg, neu, pos, compound] and label; a NaN or null score raises."""
    cols = [F.col(c) for c in SCORE_COLUMNS]
    bad = F.lit(False)
    for c in cols:
        bad = bad | c.isNull() | F.isnan(c)
    vector = F.when(bad, F.raise_error(F.lit("feature row with a null or NaN score"))).otherwise(F.array(*cols))
    return features.select("review_id", vector.cast("array<double>").alias("features"), F.col("labels").alias("label"))


def feature_scores(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """The feature table's score and label columns, without its token sequences.

    The feature table has exactly one row per valid training review, so these
    rows equal its (review_id, scores, labels) projection; jobs that never
    read ``padded_sequences`` use this and skip the vocabulary and encoding.
    Another ``split`` gives the rows that the same rules take from it.
    """
    valid = training_reviews(spark, data_dir, split).select("review_id", "text", "label")
    scores = score_sentiment(valid, SentimentRules.from_tables(spark, data_dir), keys=["review_id"], carry=["label"])
    return scores.select("review_id", *SCORE_COLUMNS, F.col("label").alias("labels"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training matrix: a four-value input vector and the label per review."""
    return to_feature_matrix(feature_scores(spark, data_dir))


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null labels and feature width of the training matrix."""
    matrix = feature_matrix(spark, data_dir)
    return matrix.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("label").alias("n_labels"),
        F.coalesce(F.max(F.size("features")), F.lit(0)).cast("int").alias("n_features"),
    )


def _feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys and labels of the feature table's rows.

    These are exactly the valid labelled train reviews, so the splits need not
    compute scores or sequences to know them.  Deliveries are checked before
    they are reduced to the latest, so no text goes through the shuffle.
    """
    reviews = read_table(spark, data_dir, "reviews").filter(F.col("split") == "train")
    checked = reviews.select("review_id", "ingested_at", "label", training_reason().isNull().alias("valid"))
    return latest_reviews(checked).filter("valid").select("review_id", F.col("label").alias("labels"))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded, unstratified folds by key hash."""
    return assign_folds(_feature_keys(spark, data_dir), "review_id").select("review_id", "fold")


def kfold_assign_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded folds of exactly balanced size."""
    return assign_exact_folds(_feature_keys(spark, data_dir), "review_id").select("review_id", "fold")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split: a holdout of ceil(0.2 n) rows."""
    return assign_holdout(_feature_keys(spark, data_dir), "review_id").select("review_id", "is_holdout")


def fold_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label balance of each fold: rows per (fold, label) and their share of the fold."""
    counts = assign_folds(_feature_keys(spark, data_dir), "review_id").groupBy("fold", F.col("labels").alias("label")).count()
    # A few rows per fold: the window over folds is small.
    total = F.sum("count").over(Window.partitionBy("fold"))
    return counts.select("fold", "label", F.col("count").alias("n"), (F.col("count") / total).alias("share"))


def next_months(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """The month starts in UTC that are later than ``first``, up to the first one later than ``last``."""
    months = [dt.datetime(first.year + first.month // 12, first.month % 12 + 1, 1, tzinfo=dt.timezone.utc)]
    while months[-1] <= last:
        months.append(dt.datetime(months[-1].year + months[-1].month // 12, months[-1].month % 12 + 1, 1, tzinfo=dt.timezone.utc))
    return months


def feature_table_versions(spark: SparkSession, data_dir: str, name: str = "default.monthly_features") -> DataFrame:
    """Replace one feature table month by month, and list each replacement with the models trained after it.

    The table's own log gives the time, row count and folder of each
    replacement; folders of earlier ones stay readable.  A model belongs to the
    last replacement whose data ended at or before the model's creation.
    """
    reviews = read_table(spark, data_dir, "reviews")
    span = reviews.agg(*[F.unix_micros(f("ingested_at")).alias(n) for f, n in ((F.min, "first"), (F.max, "last"))]).first()
    schema = "data_until timestamp, table_version int"
    if span.first is None:
        months: list[dt.datetime] = []
    else:
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        months = next_months(*[epoch + dt.timedelta(microseconds=x) for x in (span.first, span.last)])
    seen = table_log(spark, name).count()
    for until in months:
        build_feature_table(spark, data_dir, name, before=until)
    replaced = table_log(spark, name).filter(F.col("table_version") > seen).withColumn(
        "table_version", (F.col("table_version") - seen).cast("int")
    )
    data = spark.createDataFrame([(until, i + 1) for i, until in enumerate(months)], schema)
    ends = spark.createDataFrame([(i, until) for i, until in enumerate(months) if i], "table_version int, data_end timestamp")
    models = read_table(spark, data_dir, "model_versions").filter(F.col("model_name") == MODEL_NAME).select("version", "created_at")
    spans = data.join(ends, "table_version", "left")
    after = (F.col("created_at") >= F.col("data_until")) & (F.col("data_end").isNull() | (F.col("created_at") < F.col("data_end")))
    trained = (
        F.broadcast(spans).join(models, after).groupBy("table_version").agg(F.array_sort(F.collect_set("version")).alias("model_versions"))
    )
    return (
        replaced.join(data, "table_version").join(trained, "table_version", "left")
        .select(
            "table_version", "data_until", "row_count",
            F.coalesce("model_versions", F.array().cast("array<long>")).alias("model_versions"), "replaced_at", "folder",
        )
    )


# --- live feature table: first build, then merges by review_id -----------------


def _delivery_rows(reviews: DataFrame) -> DataFrame:
    """Latest delivery per review_id with the training check applied."""
    return latest_reviews(reviews).withColumn("reason", training_reason())


def first_build(
    spark: SparkSession, data_dir: str, before: dt.datetime = FIRST_BUILD_BEFORE, name: str = LIVE_TABLE
) -> DataFrame:
    """Build the live table from train deliveries before ``before``; store its vocabulary and the reviews left out."""
    reviews = read_table(spark, data_dir, "reviews").filter(
        (F.col("split") == "train") & (F.col("ingested_at") < F.lit(before))
    )
    checked = _delivery_rows(reviews)
    left_out = checked.filter(F.col("reason").isNotNull()).select("review_id", F.col("ingested_at").alias("delivered_at"))
    replace_table(spark, name + REMOVED_SUFFIX, left_out, comment="Reviews without a feature row, by delivery time")
    valid = checked.filter(F.col("reason").isNull()).select(
        "review_id", F.coalesce(decode_utf8("text"), F.lit("")).alias("text"), "label", "ingested_at"
    ).checkpoint(eager=True)
    vocabulary = fit_vocabulary(valid.select("review_id", sequence_tokens("text").alias("tokens")), "review_id")
    stored_vocabulary = replace_table(spark, name + VOCABULARY_SUFFIX, vocabulary, comment="Word ids of the first build")
    rows = feature_rows(valid, SentimentRules.from_tables(spark, data_dir), stored_vocabulary)
    rows = rows.join(valid.select("review_id", F.col("ingested_at").alias("delivered_at")), "review_id")
    return replace_table(
        spark, name, rows, comment=FEATURE_DESCRIPTION, properties={"primary_keys": "review_id"},
        validate=lambda w: check_keys(w, ["review_id"]),
    )


def merge_batch(spark: SparkSession, batch: DataFrame, rules: SentimentRules, name: str = LIVE_TABLE) -> DataFrame:
    """Merge one batch of train deliveries into the live table by review_id.

    A key whose newest delivery in the batch is later than every one merged
    before is rewritten from that delivery, or removed when that delivery
    fails the training checks; new keys are inserted.  Removed keys are kept
    with their delivery time in a table of their own, so merging any earlier
    batch again changes nothing.  That table is written last: after a failure
    between the two writes, merging the same batch again completes it.
    The keys of the new contents are validated before the table moves.
    """
    current = spark.table(name)
    vocabulary = spark.table(name + VOCABULARY_SUFFIX)
    incoming = _delivery_rows(batch.filter(F.col("split") == "train"))
    stored = current.select("review_id", F.col("delivered_at").alias("_stored_at"))
    removed = spark.table(name + REMOVED_SUFFIX).groupBy("review_id").agg(F.max("delivered_at").alias("_removed_at"))
    merged_at = F.greatest("_stored_at", "_removed_at")
    winners = incoming.join(stored, "review_id", "left").join(removed, "review_id", "left").filter(
        merged_at.isNull() | (F.col("ingested_at") > merged_at)
    ).drop("_stored_at", "_removed_at")
    winners = winners.checkpoint(eager=True)
    valid = winners.filter(F.col("reason").isNull()).select(
        "review_id", F.coalesce(decode_utf8("text"), F.lit("")).alias("text"), "label", "ingested_at"
    )
    fresh = feature_rows(valid, rules, vocabulary).join(
        valid.select("review_id", F.col("ingested_at").alias("delivered_at")), "review_id"
    )
    kept = current.join(winners.select("review_id"), "review_id", "left_anti")
    merged = kept.unionByName(fresh.select(*current.columns))
    live = replace_table(
        spark, name, merged, comment=FEATURE_DESCRIPTION, properties={"primary_keys": "review_id"},
        validate=lambda w: check_keys(w, ["review_id"]),
    )
    left_out = winners.filter(F.col("reason").isNotNull()).select("review_id", F.col("ingested_at").alias("delivered_at"))
    append_to_table(spark, name + REMOVED_SUFFIX, left_out)
    return live


def later_batches(reviews: DataFrame, after: dt.datetime, n_batches: int) -> list[DataFrame]:
    """Deliveries from ``after`` on, cut into ``n_batches`` consecutive arrival-time ranges."""
    later = reviews.filter(F.col("ingested_at") >= F.lit(after))
    bounds = later.agg(F.min("ingested_at"), F.max("ingested_at")).collect()[0]
    if bounds[0] is None:
        return []
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) / n_batches
    edges = [lo + step * i for i in range(n_batches)] + [None]
    out = []
    for start, end in zip(edges[:-1], edges[1:]):
        cond: Column = F.col("ingested_at") >= F.lit(start)
        if end is not None:
            cond = cond & (F.col("ingested_at") < F.lit(end))
        out.append(later.filter(cond))
    return out


def upsert_feature_table(spark: SparkSession, data_dir: str, n_batches: int = 4, name: str = LIVE_TABLE) -> DataFrame:
    """First build before the cut-off, then merge later train deliveries batch by batch."""
    first_build(spark, data_dir, FIRST_BUILD_BEFORE, name)
    rules = SentimentRules.from_tables(spark, data_dir)
    reviews = read_table(spark, data_dir, "reviews")
    for batch in later_batches(reviews, FIRST_BUILD_BEFORE, n_batches):
        merge_batch(spark, batch, rules, name)
    return spark.table(name).select(*BUILD_COLUMNS)


# Reference SQL (DuckDB dialect) for the split jobs: the feature rows' keys are
# the valid labelled latest train deliveries.

FEATURE_KEYS_SQL = """
SELECT review_id, label AS labels FROM (
    SELECT * FROM reviews WHERE split = 'train'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
) WHERE (text IS NULL OR try(decode(text)) IS NOT NULL) AND label IN (0, 1)
"""

FOLD_HASH_SQL = f"""
SELECT review_id, labels, ('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 15))::BIGINT AS h
FROM ({FEATURE_KEYS_SQL})
"""

HASH_FOLDS_SQL = f"SELECT review_id, CAST(h % 5 + 1 AS INTEGER) AS fold FROM ({FOLD_HASH_SQL})"

EXACT_FOLDS_SQL = f"SELECT review_id, CAST(ntile(5) OVER (ORDER BY h, review_id) AS INTEGER) AS fold FROM ({FOLD_HASH_SQL})"

HOLDOUT_SQL = f"""
SELECT review_id, row_number() OVER (ORDER BY h, review_id) <= ceil(0.2 * count(*) OVER ()) AS is_holdout
FROM ({FOLD_HASH_SQL})
"""

FOLD_LABEL_COUNTS_SQL = f"""
SELECT CAST(h % 5 + 1 AS INTEGER) AS fold, labels AS label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY h % 5) AS share
FROM ({FOLD_HASH_SQL}) GROUP BY h % 5, labels
"""


def training_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train reviews the feature table leaves out, with the reason, from each review's latest delivery."""
    reviews = read_table(spark, data_dir, "reviews").filter(F.col("split") == "train")
    checked = latest_reviews(reviews).withColumn("reason", training_reason())
    return checked.filter(F.col("reason").isNotNull()).select("review_id", "ingested_at", "label", "source_file", "reason")

TRAINING_MATRIX_SHAPE_SQL = f"""
SELECT count(*) AS n_rows, count(labels) AS n_labels, CAST(CASE WHEN count(*) > 0 THEN 4 ELSE 0 END AS INTEGER) AS n_features
FROM ({FEATURE_KEYS_SQL})
"""

TRAINING_QUARANTINE_SQL = """
SELECT review_id, ingested_at, label, source_file,
       CASE WHEN text IS NOT NULL AND try(decode(text)) IS NULL THEN 'invalid_utf8' ELSE 'bad_label' END AS reason
FROM (
    SELECT * FROM reviews WHERE split = 'train'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
) WHERE (text IS NOT NULL AND try(decode(text)) IS NULL) OR label IS NULL OR label NOT IN (0, 1)
"""
