"""The keyed, described feature table the classifier trains on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsense.sources.catalog import check_keys, replace_table, table_location

FEATURE_TABLE = "default.sentiment_features"
FEATURE_KEY = "review_id"
FEATURE_DESCRIPTION = "Features extracted for sentiment analysis"

# Stored column order of the feature table.
FEATURE_COLUMNS = (
    "sentiment_neg",
    "sentiment_neu",
    "sentiment_pos",
    "sentiment_compound",
    "labels",
    "padded_sequences",
    "review_id",
)


def write_feature_table(
    spark: SparkSession,
    features: DataFrame,
    name: str = FEATURE_TABLE,
    key: str = FEATURE_KEY,
    description: str = FEATURE_DESCRIPTION,
) -> DataFrame:
    """Replace table ``name`` with ``features`` after rejecting null or repeated keys.

    The key and the description are recorded with the table, and the
    replacement in its log.  A missing old
    table is not an error; a bad key raises before the old table is touched.
    """
    rows = features.select(*FEATURE_COLUMNS)
    return replace_table(
        spark,
        name,
        rows,
        comment=description,
        properties={"primary_keys": key},
        validate=lambda written: check_keys(written, [key]),
        logged=True,
    )


def read_feature_table(spark: SparkSession, name: str = FEATURE_TABLE) -> DataFrame:
    """All rows and columns of the stored feature table; a missing table raises."""
    if table_location(spark, name) is None:
        raise LookupError(f"feature table {name} does not exist")
    return spark.table(name)
