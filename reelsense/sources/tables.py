"""Declared schemas of the input tables and a reader that applies them.

Every job reads through :func:`read_table`, so no schema is ever inferred and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.LongType()),
        T.StructField("rating", T.LongType()),
        T.StructField("text", T.BinaryType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("ratings", T.ArrayType(T.LongType())),
    ]
)

BOOSTERS = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("shift", T.DoubleType())]
)

NEGATORS = T.StructType([T.StructField("term", T.StringType())])

IDIOMS = T.StructType(
    [T.StructField("phrase", T.StringType()), T.StructField("valence", T.DoubleType())]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("run_ref", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

MODEL_WEIGHTS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("layer", T.LongType()),
        T.StructField("activation", T.StringType()),
        T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("bias", T.ArrayType(T.DoubleType())),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("latency_ms", T.LongType()),
    ]
)

LABEL_FEEDBACK = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("label", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "reviews": REVIEWS,
    "lexicon": LEXICON,
    "boosters": BOOSTERS,
    "negators": NEGATORS,
    "idioms": IDIOMS,
    "model_versions": MODEL_VERSIONS,
    "model_weights": MODEL_WEIGHTS,
    "scoring_requests": SCORING_REQUESTS,
    "label_feedback": LABEL_FEEDBACK,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None):
    """Read a landing folder of one table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)
