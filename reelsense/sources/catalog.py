"""Catalog tables whose contents are replaced in one step.

A replacement is written to a fresh folder below the shared root, read back
and validated there, and only then does the catalog entry move to it
(``ALTER TABLE ... SET LOCATION``).  Readers see either the old rows or the
new ones, never a half-written table, and a failed validation leaves the old
table untouched.  Old folders are kept; nothing a reader may still use is
deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.session import fresh_path


LOG_SUFFIX = "_versions"
LOG_SCHEMA = "table_version int, replaced_at timestamp, row_count long, folder string"


class KeyViolation(ValueError):
    """A key column holds a null or a repeated value."""


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _folder_name(name: str) -> str:
    return name.replace(".", "__").replace("`", "")


def check_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`KeyViolation` when any key is null or appears twice."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    nulls = df.filter(any_null).limit(1).count()
    if nulls:
        raise KeyViolation(f"null value in key {keys}")
    repeated = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise KeyViolation(f"repeated key {keys}: {repeated[0].asDict()}")


def table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    return None


def replace_table(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    *,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    validate: Callable[[DataFrame], None] | None = None,
    partition_by: Sequence[str] = (),
    logged: bool = False,
) -> DataFrame:
    """Write ``df`` as the new contents of table ``name`` and return the table.

    ``validate`` receives the written rows and raises to abort; the catalog
    entry is only touched after it returns.  A ``logged`` replacement is
    entered in the table's log (:func:`table_log`) before the entry moves, so
    none takes effect without its log row.
    """
    path = fresh_path(spark, "tables", _folder_name(name))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = spark.read.parquet(path)
    if validate is not None:
        validate(written)

    props = dict(properties or {})
    if comment is not None:
        props["comment"] = comment
    prop_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())

    if logged:
        _log_replacement(spark, name, written, path)
    same_schema = False
    if spark.catalog.tableExists(name):
        same_schema = spark.table(name).schema.simpleString() == written.schema.simpleString()
    if same_schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(path)}")
        if prop_sql:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({prop_sql})")
    else:
        parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        create = (
            f"CREATE TABLE {name} USING parquet {parts} LOCATION {_quote(path)}"
            + (f" COMMENT {_quote(comment)}" if comment is not None else "")
            + (f" TBLPROPERTIES ({prop_sql})" if prop_sql else "")
        )
        _change_schema(spark, name, create)
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _change_schema(spark: SparkSession, name: str, create: str) -> None:
    """Run ``create`` in place of the old table.  If it fails, the old table is set up again as it was."""
    before = spark.sql(f"SHOW CREATE TABLE {name}").first()[0] if spark.catalog.tableExists(name) else None
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    try:
        spark.sql(create)
    except Exception:
        if before is not None:
            spark.sql(before)
        raise


def table_log(spark: SparkSession, name: str) -> DataFrame:
    """Every logged replacement of table ``name``: its number from 1, time, row count and folder.

    The folders stay readable, so each row tells where to find what the table held.
    """
    if not spark.catalog.tableExists(name + LOG_SUFFIX):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.table(name + LOG_SUFFIX)


def _log_replacement(spark: SparkSession, name: str, written: DataFrame, folder: str) -> None:
    last = table_log(spark, name).agg(F.max("table_version").alias("n"), F.max("replaced_at").alias("at")).first()
    entry = spark.range(1).select(
        F.lit((last.n or 0) + 1).cast("int").alias("table_version"),
        F.greatest(F.current_timestamp(), F.lit(last.at).cast("timestamp")).alias("replaced_at"),
        F.lit(written.count()).cast("long").alias("row_count"),
        F.lit(folder).alias("folder"),
    )
    append_to_table(spark, name + LOG_SUFFIX, entry, comment=f"Replacements of {name}")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r.key: r.value for r in rows}


def append_to_table(spark: SparkSession, name: str, df: DataFrame, comment: str | None = None) -> DataFrame:
    """Append rows to table ``name``, creating it (empty) first when missing."""
    if not spark.catalog.tableExists(name):
        replace_table(spark, name, df.limit(0), comment=comment)
    df.select(*spark.table(name).columns).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
