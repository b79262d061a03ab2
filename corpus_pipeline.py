"""Turn raw documents into token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written before the next stage reads it, so a lost executor repeats part of one
stage at most.  All but the last return the columns of the documents they got.
An empty table passes through every stage.  Rows are told apart even where their
``doc_id`` is NULL or shared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bpe_codec import encode_documents
from salesmart.llm.exact_dedup import exact_duplicates
from salesmart.llm.near_dedup import near_duplicates
from salesmart.llm.quality_classifier import learn_quality, quality_scorer
from salesmart.llm.source_mixing import mix_sources
from salesmart.llm.tables import read_table, whole_text
from salesmart.plans.storage import new_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the ``labels`` table, rejects.

    NULL and empty texts are judged like any other.
    """
    score = quality_scorer(spark, learn_quality(docs, read_table(spark, tables_dir, "labels")))
    return docs.filter(score(whole_text()) >= 0.5)


def _with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row as a struct, ``document``, with a ``key`` of its own: the ``doc_id`` if all differ and none is NULL, else a number.

    Numbers are stored with the rows, so that every later read finds the same.
    """
    document = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    rows = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    if rows.filter("rows > 1 or doc_id is null").isEmpty():
        return docs.select(F.col("doc_id").alias("key"), document)
    path = new_work_dir(spark, "keyed_documents")
    docs.select(F.monotonically_increasing_id().alias("key"), document).write.parquet(path)
    return spark.read.parquet(path)


def _by_key(keyed: DataFrame) -> DataFrame:
    """The documents with their key as ``doc_id``."""
    return keyed.select(F.col("key").alias("doc_id"), "document.text", "document.source")


def _kept(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that ``groups`` (by key) does not drop."""
    dropped = groups.filter("not kept").select(F.col("doc_id").alias("key"))
    return keyed.join(dropped, "key", "left_anti").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of all those whose texts are equal but for white space; all empty texts are equal."""
    keyed = _with_keys(spark, docs)
    return _kept(keyed, exact_duplicates(_by_key(keyed)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; texts without words are in no group."""
    keyed = _with_keys(spark, docs)
    return _kept(keyed, near_duplicates(_by_key(keyed)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources meet their weights, in shuffled order; one taken twice has two rows.

    Documents of no words are not taken.
    """
    keyed = _with_keys(spark, docs)
    copies = mix_sources(_by_key(keyed)).select(F.col("doc_id").alias("key"), F.explode("copies").alias("copy"))
    order = ["copy.shard", "copy.place"]
    return keyed.join(copies, "key").repartitionByRange(*order).sortWithinPartitions(*order).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each row: ``doc_id`` and ``token_ids``."""
    return encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; results of stages go to the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
