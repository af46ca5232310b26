"""Exactly-once micro-batch output without a transactional table format.

Every micro-batch writes into its own folder, ``batch=<id>``, in overwrite
mode.  When a batch is replayed after a failure (the checkpoint had not yet
recorded it as committed), it recomputes the same rows from the same offsets
and state and replaces its own folder, so nothing is lost or written twice.
Readers take the union of the batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch`, with the ``batch`` number as a column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", batch long")
    try:
        return reader.parquet(root)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch long")


def latest_per_key(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """For update-mode outputs: each key's values from the greatest batch that wrote it."""
    picked = F.max_by(F.struct(*value_cols), F.col("batch")).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    name: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything available now through ``handler`` and stop, committing offsets in the checkpoint."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name or ''} failed: {error}")
