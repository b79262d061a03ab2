"""Readers and small helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.storage import new_work_dir


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession, application: str) -> None:
    package = Path(__file__).parents[1]
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(package.rglob("*.py")):
            file.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, once per application, so they need no installed copy."""
    _ship_package(spark, spark.sparkContext.applicationId)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` under ``tables_dir``."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a document, with NULL read as empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def written(frame: DataFrame) -> DataFrame:
    """``frame`` written as a table in the shared checkpoint folder and read again.

    This cuts its lineage like a checkpoint.  Spark also learns its true size, where
    the estimate for a checkpoint of joined checkpoints grows with every round of a loop.
    """
    path = new_work_dir(frame.sparkSession, "steps")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def texts_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (never NULL) alone, so other columns of the input can have any name."""
    ship_package(documents.sparkSession)
    return documents.select("doc_id", whole_text().alias("text"))


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup Arrow batches that are sorted by ``key`` so that no key is split over two tables.

    Only the rows of the last key of a batch are held back, so memory stays at
    one batch plus one key's rows.
    """
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        keys = table.column(key).to_numpy()
        if held and held[0].column(key)[0].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        last = len(keys)
        while last and keys[last - 1] == keys[-1]:
            last -= 1
        if last:
            yield pa.concat_tables([*held, table.slice(0, last)])
            held = []
        held.append(table.slice(last))
    if held:
        yield pa.concat_tables(held)
