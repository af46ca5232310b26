"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from reelsense.sources.tables import table_path

BROADCAST_BYTES = 64 << 20
_BUCKET_BITS = 32_768  # of Spark's bitmap functions
_MOST_BUCKETS = 8_192


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table (documents, pages, benchmark or labels) with the columns its files have."""
    return spark.read.parquet(table_path(data_dir, name))


def small_side(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialise a join side; broadcast it if its rows take at most ``max_bytes``.

    Arrays and texts count with all they hold.  A larger side is joined by a
    shuffle, where adaptive execution splits hot keys.
    """
    table = table.checkpoint(eager=True)
    return F.broadcast(table) if _total_bytes(table) <= max_bytes else table


def join_few(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` ("inner" or "left") with the rows of a ``table`` that has few of their keys; the first key is a 64-bit hash.

    A table of at most :data:`BROADCAST_BYTES` is broadcast.  For a larger one, a bitmap
    of its hashes is, and only rows that it lets pass are shuffled: all that
    have a partner, and few others.  The bitmap takes 32 MB at most.
    """
    table = table.checkpoint(eager=True)
    if _total_bytes(table) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), keys, how)
    tested = passing_rows(rows, table, keys[0])
    found = tested.where("passes").drop("passes").join(table, keys, how)
    if how == "inner":
        return found
    return found.unionByName(tested.where("NOT passes").drop("passes"), allowMissingColumns=True)


def passing_rows(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the column ``passes``: true if the 64-bit hash ``key`` occurs in ``table``, and for few other rows."""
    buckets = min(_MOST_BUCKETS, table.count() * 16 // _BUCKET_BITS + 1)
    place = F.pmod(F.col(key), F.lit(buckets * _BUCKET_BITS)) + 1
    bucket, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place).cast("int")
    bitmap = table.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    passes = F.coalesce(F.getbit(byte, at.bitwiseAND(7)) == 1, F.lit(False))
    tested = rows.withColumn("_bucket", bucket).join(F.broadcast(bitmap.checkpoint(eager=True)), "_bucket", "left")
    return tested.withColumn("passes", passes).drop("_bucket", "_bits")


def _total_bytes(table: DataFrame) -> int:
    flexible = [F.coalesce(_value_bytes(F.col(f.name), f.dataType), F.lit(0)) for f in table.schema.fields]
    return table.agg(F.sum(sum(flexible, F.lit(16)))).first()[0] or 0


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        return F.octet_length(value) + 16
    if isinstance(kind, ArrayType):
        return F.size(value) * 8 + 24
    if isinstance(kind, StructType):
        return F.lit(8 * len(kind.fields) + 16)
    return F.lit(8)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made of a batch stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def row_keys(doc_id: str = "doc_id", text: str = "text") -> tuple[Column, Column]:
    """Two hashes, 96 bits in all, that identify a row by its id and text, nulls included.

    Rows equal in both are treated as one document wherever a result is joined back.
    """
    row = F.struct(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return F.xxhash64(row, F.lit(7)), F.hash(F.col(text), F.col(doc_id))
