"""Where jobs keep intermediate and published data.

Intermediate results that must be stable across several passes are cut from
their lineage with a reliable ``checkpoint()`` into the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), so a lost executor recomputes
nothing upstream.  Published tables and stream checkpoints default to
folders under that same shared location unless the caller names a path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "_salesmart_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  Only when it is
    unset in a local session (as in tests) is a folder under the session's
    warehouse directory chosen and registered as the checkpoint folder; on a
    cluster an unset checkpoint folder is an error, since a folder on one
    machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_generated(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage (HDFS, S3, ...)")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/{_FALLBACK_SUBDIR}"
    sc.setCheckpointDir(configured)
    return configured


def _looks_generated(path: str) -> bool:
    # setCheckpointDir(d) stores d/<uuid>; report the folder the user chose.
    tail = path.rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint location."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder on shared storage for one step of a job; it is deleted when the step is over."""
    path = new_work_dir(spark, purpose)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
