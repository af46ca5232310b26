"""Stream jobs over landed review deliveries: ingest, sentiment scoring and feature-table merges.

Each reads a landing folder as a file stream with the declared schema (files
are taken oldest first) and writes every micro-batch exactly once (see
:mod:`reelsense.streaming.sinks`).  Exact repeats carry the same ``review_id``
and ``ingested_at``; they are dropped by comparing each micro-batch with what
earlier ones wrote for the same span of time.  So no state is kept, and a file
that lands out of order, however late, is taken like any other.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.text import decode_utf8, is_valid_utf8
from reelsense.operators.dedupe import distinct_deliveries
from reelsense.operators.sentiment import SCORE_COLUMNS, SentimentRules, score_sentiment
from reelsense.operators.validation import with_review_reason
from reelsense.plans.features import FIRST_BUILD_BEFORE, LIVE_TABLE, BUILD_COLUMNS, merge_batch
from reelsense.plans.reviews import good_review_rows, quarantine_rows
from reelsense.sources.tables import read_stream_table
from reelsense.streaming.sinks import read_batches, run_available, write_batch

BRONZE_SCHEMA = (
    "review_id bigint, movie_id bigint, split string, label bigint, rating bigint, text string, "
    "source_file string, posted_at timestamp, ingested_at timestamp"
)
QUARANTINE_SCHEMA = "review_id bigint, ingested_at timestamp, source_file string, reason string"
SCORED_SCHEMA = (
    "review_id bigint, ingested_at timestamp, sentiment_neg double, sentiment_neu double, "
    "sentiment_pos double, sentiment_compound double"
)


@dataclass(frozen=True)
class StreamPaths:
    """Where one stream job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    def part(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"


def new_deliveries(batch: DataFrame, batch_id: int, *written: DataFrame) -> DataFrame:
    """The distinct deliveries of a micro-batch that no earlier one put into ``written``.

    Only written rows of the batch's own time span are read.
    """
    first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    same_span = F.col("ingested_at").isNull() | F.col("ingested_at").between(F.lit(first), F.lit(last))
    new = distinct_deliveries(batch)
    for table in written:
        earlier = table.filter((F.col("batch") < batch_id) & same_span).select(
            F.col("review_id").alias("_id"), F.col("ingested_at").alias("_at")
        )
        same = F.col("review_id").eqNullSafe(F.col("_id")) & F.col("ingested_at").eqNullSafe(F.col("_at"))
        new = new.join(earlier, same, "left_anti")
    return new


def ingest_reviews_stream(
    spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Check every delivery as the batch ingest does; good rows to bronze, bad rows to quarantine."""
    bronze, quarantine = paths.part("bronze"), paths.part("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        written = read_batches(spark, bronze, BRONZE_SCHEMA), read_batches(spark, quarantine, QUARANTINE_SCHEMA)
        checked = with_review_reason(new_deliveries(batch, batch_id, *written)).persist()
        write_batch(good_review_rows(checked), bronze, batch_id)
        write_batch(quarantine_rows(checked), quarantine, batch_id)
        checked.unpersist()

    run_available(read_stream_table(spark, landing, "reviews", max_files), paths.checkpoint, handle, "ingest_reviews")
    return read_batches(spark, bronze, BRONZE_SCHEMA).drop("batch")


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths.part("quarantine"), QUARANTINE_SCHEMA).drop("batch")


def score_reviews_stream(
    spark: SparkSession,
    landing: str,
    rules: SentimentRules,
    paths: StreamPaths,
    max_files: int | None = None,
) -> DataFrame:
    """Sentiment scores of every distinct, decodable delivery as it lands (one row per delivery)."""
    scored_root = paths.part("scored")
    rules = rules.checked()

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = new_deliveries(batch, batch_id, read_batches(spark, scored_root, SCORED_SCHEMA))
        docs = new.filter(is_valid_utf8("text")).select(
            "review_id", "ingested_at", F.coalesce(decode_utf8("text"), F.lit("")).alias("text")
        )
        scored = score_sentiment(docs, rules, keys=["review_id", "ingested_at"], text_col="text")
        write_batch(scored.select("review_id", "ingested_at", *SCORE_COLUMNS), scored_root, batch_id)

    run_available(read_stream_table(spark, landing, "reviews", max_files), paths.checkpoint, handle, "score_reviews")
    return read_batches(spark, scored_root, SCORED_SCHEMA).drop("batch")


def upsert_feature_table_stream(
    spark: SparkSession,
    landing: str,
    rules: SentimentRules,
    checkpoint: str,
    table: str = LIVE_TABLE,
    after: dt.datetime = FIRST_BUILD_BEFORE,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the live feature table current: every micro-batch merges by review_id.

    The table must hold a first build (deliveries before ``after``); only
    later train deliveries are merged.  A merge commits before the stream
    records the batch, and a replayed batch changes nothing.
    """
    rules = rules.checked()
    stream = read_stream_table(spark, landing, "reviews", max_files).filter(
        (F.col("split") == "train") & (F.col("ingested_at") >= F.lit(after))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, rules, table)

    run_available(stream, checkpoint, handle, "upsert_feature_table")
    return spark.table(table).select(*BUILD_COLUMNS)

