"""Jobs over the raw review deliveries: scans, dedupe, ingest checks and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.functions.text import decode_utf8, decode_utf8_replacing, decode_utf8_strict, is_valid_utf8
from reelsense.operators.dedupe import distinct_deliveries, latest_reviews
from reelsense.operators.validation import with_review_reason
from reelsense.sources.catalog import append_to_table
from reelsense.sources.tables import REVIEWS, read_table
from reelsense.plans.common import current_reviews

BRONZE_TABLE = "default.reviews_bronze"


def source_order() -> tuple:
    """Source order of deliveries: arrival time, then key."""
    return (F.col("ingested_at").asc(), F.col("review_id").asc())


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per review_id: its latest delivery, every column unchanged."""
    return latest_reviews(read_table(spark, data_dir, "reviews"))


def read_labeled_text(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """One split as keyed (raw text, label) pairs from each review's latest delivery."""
    return current_reviews(spark, data_dir, [split]).select("review_id", "text", "label")


def decode_text(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every distinct delivery decoded as UTF-8, with a validity flag instead of guessing.

    In strict mode the job fails on the first malformed delivery.
    """
    rows = distinct_deliveries(read_table(spark, data_dir, "reviews"))
    text = decode_utf8_strict("text") if strict else decode_utf8("text")
    return rows.select("review_id", "ingested_at", text.alias("text"), is_valid_utf8("text").alias("valid"))


def preview_reviews(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` train deliveries in source order as ordinal, snippet and sentiment word."""
    first = read_table(spark, data_dir, "reviews").filter(F.col("split") == "train").orderBy(*source_order()).limit(n)
    # ``first`` holds at most n rows, so numbering them in one window is bounded.
    ordinal = F.row_number().over(Window.orderBy(*source_order()))
    snippet = F.coalesce(F.substring(decode_utf8_replacing("text"), 1, 50), F.lit(""))
    sentiment = F.when(F.coalesce(F.col("label"), F.lit(0)) == 0, "Negative").otherwise("Positive")
    return first.select(
        ordinal.cast("int").alias("ordinal"),
        "review_id",
        snippet.alias("snippet"),
        sentiment.alias("sentiment"),
    )


def take_n(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` train deliveries in source order, all columns, repeats included."""
    reviews = read_table(spark, data_dir, "reviews")
    return reviews.filter(F.col("split") == "train").orderBy(*source_order()).limit(n)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique 64-bit ``row_id`` that every later branch sees unchanged.

    ``monotonically_increasing_id`` depends on partitioning, so the rows are
    materialised with a reliable checkpoint in the shared checkpoint folder
    before anyone reads the ids.
    """
    return df.withColumn("row_id", F.monotonically_increasing_id()).checkpoint(eager=True)


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable row key for every distinct delivery."""
    rows = distinct_deliveries(read_table(spark, data_dir, "reviews")).select("review_id", "ingested_at")
    return with_row_id(rows)


def _checked_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_review_reason(distinct_deliveries(read_table(spark, data_dir, "reviews")))


def good_review_rows(checked: DataFrame) -> DataFrame:
    """The clean side of the review checks: decoded text, null text as ''."""
    return checked.filter(F.col("reason").isNull()).select(
        *[
            F.coalesce(decode_utf8("text"), F.lit("")).alias("text") if f.name == "text" else F.col(f.name)
            for f in REVIEWS.fields
        ]
    )


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """The quarantine side of the review checks: one row per bad delivery with its reason."""
    return checked.filter(F.col("reason").isNotNull()).select("review_id", "ingested_at", "source_file", "reason")


def ingest_review_files(spark: SparkSession, data_dir: str, table: str = BRONZE_TABLE) -> DataFrame:
    """Load landed review files into the bronze table, quarantining bad rows with a reason.

    Exact re-deliveries count once; different deliveries of one review_id are
    all kept.  Both sides are appended to their tables; of the bronze table, the
    deliveries of this input are returned.
    """
    checked = _checked_deliveries(spark, data_dir).checkpoint(eager=True)
    append_new_deliveries(spark, f"{table}_quarantine", quarantine_rows(checked), "Rejected review deliveries")
    good = good_review_rows(checked)
    loaded = append_new_deliveries(spark, table, good, "Validated review deliveries")
    return loaded.join(good.select("review_id", "ingested_at"), ["review_id", "ingested_at"], "left_semi").select(*loaded.columns)


def append_new_deliveries(spark: SparkSession, table: str, rows: DataFrame, comment: str) -> DataFrame:
    """Append the deliveries not yet in ``table``, so loading the same files again is a no-op."""
    if spark.catalog.tableExists(table):
        rows = rows.join(spark.table(table).select("review_id", "ingested_at"), ["review_id", "ingested_at"], "left_anti")
    return append_to_table(spark, table, rows, comment=comment)


def quarantine_invalid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct bad delivery with the first check it fails."""
    return quarantine_rows(_checked_deliveries(spark, data_dir))


def review_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids delivered more than once with different content."""
    rows = distinct_deliveries(read_table(spark, data_dir, "reviews"))
    versions = F.count(F.lit(1))

    def changed(c: str) -> F.Column:
        # More than one distinct value, null counting as a value of its own.
        present = F.count(c)
        return (F.min(c) != F.max(c)) | ((present > 0) & (present < versions))

    return (
        rows.groupBy("review_id")
        .agg(
            versions.alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.coalesce(changed("text"), F.lit(False)).alias("text_changed"),
            F.coalesce(changed("label"), F.lit(False)).alias("label_changed"),
        )
        .filter(F.col("versions") >= 2)
    )


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review bodies shared by several review ids, flagging copies across splits.

    Bodies are grouped by their SHA-256 digest, so the shuffle carries 64
    characters per review instead of the whole text.
    """
    current = latest_reviews(read_table(spark, data_dir, "reviews"))
    bodies = current.filter(F.col("text").isNotNull() & F.col("text").cast("string").rlike("[^ \\t\\r\\n]"))
    return (
        bodies.select(F.sha2("text", 256).alias("digest"), "review_id", "split")
        .groupBy("digest")
        .agg(
            F.min("review_id").alias("min_review_id"),
            F.count(F.lit(1)).alias("n_reviews"),
            F.sort_array(F.collect_list("review_id")).alias("review_ids"),
            (F.min("split") != F.max("split")).alias("cross_split"),
        )
        .filter(F.col("n_reviews") >= 2)
        .drop("digest")
    )


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance per split: rows per (split, label) and their share of the split."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "ingested_at", "split", "label")
    counts = latest_reviews(reviews).groupBy("split", "label").count()
    # One row per (split, label) pair: a handful of rows, so the window is small.
    total = F.sum("count").over(Window.partitionBy("split"))
    return counts.select("split", "label", F.col("count").alias("n"), (F.col("count") / total).alias("share"))


def label_rating_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels against star ratings: negative is 1-4 stars, positive 7-10."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "ingested_at", "split", "label", "rating")
    current = latest_reviews(reviews).filter(F.col("split").isin("train", "test"))
    label, rating = F.col("label"), F.col("rating")
    consistent = ((label == 0) & rating.between(1, 4)) | ((label == 1) & rating.between(7, 10))
    return (
        current.groupBy("split", "label", "rating")
        .count()
        .select("split", "label", "rating", F.col("count").alias("n"), F.coalesce(consistent, F.lit(False)).alias("consistent"))
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the jobs above return; the tests compare the jobs with them.

LATEST_REVIEWS_SQL = """
SELECT * FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
"""

READ_LABELED_TEXT_SQL = """
SELECT review_id, text, label FROM reviews WHERE split = 'train'
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
"""

FIRST_TRAIN_DELIVERIES_SQL = """
SELECT * FROM reviews WHERE split = 'train' ORDER BY ingested_at, review_id LIMIT 100
"""

SPLIT_LABEL_BALANCE_SQL = f"""
WITH d AS ({LATEST_REVIEWS_SQL})
SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM d GROUP BY split, label
"""

LABEL_RATING_CONSISTENCY_SQL = f"""
WITH d AS ({LATEST_REVIEWS_SQL})
SELECT split, label, rating, count(*) AS n,
       coalesce((label = 0 AND rating BETWEEN 1 AND 4) OR (label = 1 AND rating BETWEEN 7 AND 10), false) AS consistent
FROM d WHERE split IN ('train', 'test') GROUP BY split, label, rating
"""

REVIEW_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT ON (review_id, ingested_at) * FROM reviews)
SELECT review_id, count(*) AS versions, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) > 1 AS text_changed,
       count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) > 1 AS label_changed
FROM d GROUP BY review_id HAVING count(*) >= 2
"""

DELIVERY_CHECKS_SQL = """
WITH d AS (SELECT DISTINCT ON (review_id, ingested_at) * FROM reviews)
SELECT *, CASE
    WHEN text IS NOT NULL AND try(decode(text)) IS NULL THEN 'invalid_utf8'
    WHEN split IS NULL OR split NOT IN ('train', 'test', 'unsupervised') THEN 'bad_split'
    WHEN split IN ('train', 'test') AND label IS NOT NULL AND label NOT IN (0, 1) THEN 'bad_label'
    WHEN split = 'unsupervised' AND (label IS NULL OR label <> -1) THEN 'bad_label'
    WHEN rating IS NOT NULL AND rating NOT BETWEEN 1 AND 10 THEN 'bad_rating'
END AS reason
FROM d
"""

QUARANTINED_DELIVERIES_SQL = f"""
SELECT review_id, ingested_at, source_file, reason FROM ({DELIVERY_CHECKS_SQL}) WHERE reason IS NOT NULL
"""

INGESTED_DELIVERIES_SQL = f"""
SELECT review_id, movie_id, split, label, rating, coalesce(decode(text), '') AS text, source_file, posted_at, ingested_at
FROM ({DELIVERY_CHECKS_SQL}) WHERE reason IS NULL
"""

DECODED_DELIVERIES_SQL = """
SELECT DISTINCT ON (review_id, ingested_at) review_id, ingested_at, try(decode(text)) AS text,
       text IS NULL OR try(decode(text)) IS NOT NULL AS valid
FROM reviews
"""
