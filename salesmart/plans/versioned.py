"""Versioned Parquet tables with an explicit commit record.

Plain Parquet has no transactions, so every table here is written as
immutable versions: ``<root>/version=<v>/`` holds the data of version ``v``
and ``<root>/_commits/version=<v>/`` records that it is complete.  Readers
use the greatest committed version only, so a job stopped half-way leaves
the previous version in place (nothing half-published), and redoing version
``v`` overwrites exactly the same folders (no row is doubled).
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([T.StructField("committed_at_ms", T.LongType()),
                               T.StructField("note", T.StringType())])


# No such folder, or no data file in it yet.  Any other error must not pass for an empty table.
_NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in _NOTHING_THERE:
            return None
        raise


def committed_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """The committed versions of a table as a DataFrame with a ``version`` column, or None."""
    df = _read_or_none(spark, f"{root}/_commits")
    if df is None or "version" not in df.columns:
        return None
    return df.select(F.col("version").cast("bigint").alias("version"), "note")


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Greatest committed version, or None when nothing has been committed."""
    versions = committed_versions(spark, root)
    if versions is None:
        return None
    return versions.agg(F.max("version")).first()[0]


def next_version(spark: SparkSession, root: str) -> int:
    v = latest_version(spark, root)
    return 1 if v is None else v + 1


def stream_batch_note(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A commit note that names a micro-batch: the streaming query's own id, kept in its checkpoint, and the batch id."""
    query = spark.read.json(f"{checkpoint}/metadata").first()["id"]
    return f"stream {query} batch {batch_id}"


def is_committed(spark: SparkSession, root: str, note: str) -> bool:
    """Whether some version of the table was committed with this note."""
    versions = committed_versions(spark, root)
    return versions is not None and not versions.filter(F.col("note") == note).isEmpty()


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> None:
    """Write (or rewrite) the data of one version; not visible until committed.

    Every version is a whole copy of its table, so it is compressed more tightly than by default.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/version={version}")


def commit(spark: SparkSession, root: str, version: int, note: str = "") -> None:
    """Record ``version`` as complete (idempotent)."""
    row = spark.createDataFrame([(int(time.time() * 1000), note)], _COMMIT_SCHEMA)
    row.coalesce(1).write.mode("overwrite").parquet(f"{root}/_commits/version={version}")


def read_version(spark: SparkSession, root: str, version: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame | None:
    """Data of ``version`` (default: latest committed), or None when there is none."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        return None
    return _read_or_none(spark, f"{root}/version={version}", schema)


def stored_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of the latest committed version of the tables under ``root``; no rows when there is none."""
    version = latest_version(spark, root)
    df = None if version is None else read_version(spark, f"{root}/{name}", version, schema)
    return spark.createDataFrame([], schema) if df is None else df


def replace_table(df: DataFrame, root: str, note: str = "") -> int:
    """Write ``df`` as the next version of the table at ``root`` and commit it."""
    spark = df.sparkSession
    version = next_version(spark, root)
    write_version(df, root, version)
    commit(spark, root, version, note)
    return version
