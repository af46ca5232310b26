"""Row checks for review deliveries and logged scoring requests.

Each check set yields a ``reason`` column: the first failing check's name, or
null for a good row.  Splitting on it gives the clean output and the
quarantine side output in one pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsense.functions.text import is_valid_utf8

SPLITS = ("train", "test", "unsupervised")
LABELLED_SPLITS = ("train", "test")
UNSUPERVISED_LABEL = -1
FEATURE_WIDTH = 4


def review_reason() -> Column:
    """The first failing review check, or null for a good delivery.

    Order: ``invalid_utf8`` (text present but not well-formed UTF-8),
    ``bad_split``, ``bad_label`` (not 0, 1 or null in train and test; not -1
    in unsupervised), ``bad_rating`` (outside 1..10; null passes).
    """
    split, label, rating = F.col("split"), F.col("label"), F.col("rating")
    labelled_ok = label.isNull() | label.isin(0, 1)
    label_ok = F.when(split.isin(*LABELLED_SPLITS), labelled_ok).otherwise(
        F.coalesce(label == UNSUPERVISED_LABEL, F.lit(False))
    )
    return (
        F.when(~is_valid_utf8("text"), F.lit("invalid_utf8"))
        .when(split.isNull() | ~split.isin(*SPLITS), F.lit("bad_split"))
        .when(~label_ok, F.lit("bad_label"))
        .when(rating.isNotNull() & ~rating.between(1, 10), F.lit("bad_rating"))
    )


def with_review_reason(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", review_reason())


def training_reason() -> Column:
    """Why a labelled training review cannot become a feature row (null if it can)."""
    label = F.col("label")
    return F.when(~is_valid_utf8("text"), F.lit("invalid_utf8")).when(
        label.isNull() | ~label.isin(0, 1), F.lit("bad_label")
    )


def request_reason(known_version: Column) -> Column:
    """The first failing request check, or null for a scorable request.

    Order: ``null_features``, ``wrong_width`` (not exactly four values),
    ``non_finite`` (a null, NaN or infinite value), ``unknown_version`` (no
    weights for the model name and version; ``known_version`` is the flag
    from a lookup join).
    """
    features = F.col("features")
    finite = F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return (
        F.when(features.isNull(), F.lit("null_features"))
        .when(F.size(features) != FEATURE_WIDTH, F.lit("wrong_width"))
        .when(~finite, F.lit("non_finite"))
        .when(~F.coalesce(known_version, F.lit(False)), F.lit("unknown_version"))
    )
