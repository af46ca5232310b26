"""Inputs shared by several jobs: the current review rows in their usual shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.text import decode_utf8, is_valid_utf8
from reelsense.operators.dedupe import latest_reviews
from reelsense.operators.sentiment import SentimentRules, score_sentiment
from reelsense.operators.validation import training_reason
from reelsense.sources.tables import read_table


def current_reviews(spark: SparkSession, data_dir: str, splits: Sequence[str] | None = None) -> DataFrame:
    """Each review_id's latest delivery, raw bytes, optionally for some splits only."""
    reviews = read_table(spark, data_dir, "reviews")
    if splits is not None:
        reviews = reviews.filter(F.col("split").isin(*splits))
    return latest_reviews(reviews)


def decoded_current_reviews(
    spark: SparkSession, data_dir: str, splits: Sequence[str] | None = None
) -> DataFrame:
    """Latest deliveries whose bytes are well-formed UTF-8, text decoded (null becomes '')."""
    latest = current_reviews(spark, data_dir, splits)
    return latest.filter(is_valid_utf8("text")).withColumn(
        "text", F.coalesce(decode_utf8("text"), F.lit(""))
    )


def training_reviews(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """The rows of a split that a feature table takes: latest delivery, valid text, label 0 or 1."""
    latest = current_reviews(spark, data_dir, [split])
    return latest.filter(training_reason().isNull()).withColumn(
        "text", F.coalesce(decode_utf8("text"), F.lit(""))
    )


def scored_reviews(
    spark: SparkSession,
    data_dir: str,
    carry: Sequence[str] = ("movie_id", "split", "label", "rating", "posted_at", "ingested_at"),
) -> DataFrame:
    """Sentiment scores of every current, decodable review, with review columns carried along."""
    docs = decoded_current_reviews(spark, data_dir)
    rules = SentimentRules.from_tables(spark, data_dir)
    return score_sentiment(docs, rules, keys=["review_id"], text_col="text", carry=list(carry))
