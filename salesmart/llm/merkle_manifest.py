"""A manifest of a dataset: one digest for all documents, and a short proof for each of them.

The documents of one language are the leaves of a tree whose nodes have eight
children; the roots of all languages are the leaves of another one.  Every node is
the digest of its children and is stored with them, so the stored records can be
followed from digest to digest.  All proofs are read off in one descent: at
each level the children of a node are looked up once for all documents below it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table
from salesmart.plans.storage import checkpointed, new_work_dir

#: Children of a node; a place in the tree is a number whose octal digits lead to it from the root.
FANOUT = 8

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def document_digest(text: Column) -> Column:
    """The digest of a document with this text: each field as its length in bytes and its value, or ``-`` for NULL."""
    parts = []
    for name in FIELDS:
        value = (text if name == "text" else F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return _digest(*parts)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Add ``place`` (from 0, in order of ``doc_id``) and ``size`` within each ``tree``.

    Rows are sorted in ranges, so a tree with most of all documents is spread over many tasks.  Where each
    tree begins in a range comes from a table with a row for each range and tree.
    """
    order = [F.asc("tree"), F.asc_nulls_first("doc_id"), F.asc("digest")]
    sorted_rows = checkpointed(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                               .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (sorted_rows.groupBy(part.alias("part"), "tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
            .select("part", "tree", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                    F.sum("n").over(of_tree).alias("size")))
    return (sorted_rows.withColumn("part", part).join(runs, ["part", "tree"])
            .withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "before"))


def _grow(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over ``nodes`` (``tree, place, size, digest``) level by level and store their records.

    Returns the stored levels, lowest first, and the top node of each tree with its ``level`` (0 for a lone leaf).
    """
    spark = nodes.sparkSession
    levels: list[DataFrame] = []
    tops = [nodes.filter("size = 1").select("tree", "digest", F.lit(0).alias("level"))]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda child: child["digest"])
        (nodes.filter("size > 1")
         .groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"))
         .agg(children.alias("children")).withColumn("digest", _digest(F.array_join("children", "")))
         .write.parquet(f"{folder}/level={len(levels) + 1}"))
        nodes = spark.read.parquet(f"{folder}/level={len(levels) + 1}")
        levels.append(nodes)
        tops.append(nodes.filter("size = 1").select("tree", "digest", F.lit(len(levels)).alias("level")))
        size = -(-size // FANOUT)
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return levels, checkpointed(found)


def _others(children: Column, digit: Column) -> Column:
    """What stands before and after one child, as text."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
                    F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("after"))


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Follow the records from ``roots`` (``tree, digest, level, path``) down to the runs of leaves.

    Returns ``tree``, ``run`` (number of the run), its ``children`` (NULL for a lone leaf) and the ``path`` that leads
    to it: for each level from the top the siblings that were passed.
    """
    found = roots.filter("level = 0").select("tree", F.lit(0).cast("long").alias("run"),
                                             F.lit(None).cast("array<string>").alias("children"), "path")
    nodes = None
    for level in range(len(levels), 0, -1):
        here = roots.filter(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("run"), "digest", "path")
        nodes = here if nodes is None else nodes.unionByName(here)
        records = levels[level - 1].select("digest", "children").dropDuplicates(["digest"])
        runs = nodes.join(records, "digest").select("tree", "run", "children", "path")
        if level == 1:
            return found.unionByName(runs)
        nodes = runs.select("tree", "run", "path", "children", F.posexplode("children").alias("digit", "digest")).select(
            "tree", (F.col("run") * FANOUT + F.col("digit")).alias("run"), "digest",
            F.concat("path", F.array(_others(F.col("children"), F.col("digit")))).alias("path"))
    return found


def _with_paths(leaves: DataFrame, runs: DataFrame) -> DataFrame:
    """Join ``leaves`` with the whole path that leads to each."""
    digit = (F.col("place") % FANOUT).cast("int")
    last = F.when(F.col("children").isNull(), F.slice("path", 1, 0)).otherwise(F.array(_others(F.col("children"), digit)))
    return (leaves.withColumn("run", F.floor(F.col("place") / FANOUT)).join(runs, ["tree", "run"])
            .withColumn("path", F.concat("path", last)).drop("run", "children"))


@dataclass(frozen=True)
class Manifest:
    """The ``root`` digest of a dataset (None if it is empty) and one row for each document.

    ``documents`` has ``doc_id``, ``digest`` (its leaf), the ``claimed`` digest given for it, ``subroot`` and the
    ``path`` from its leaf up to the root: the siblings before and after it on every level.
    """

    root: str | None
    documents: DataFrame


def build_manifest(documents: DataFrame, folder: str, claimed: Column | None = None) -> Manifest:
    """Build the manifest of ``documents`` and store its records under the new folder ``folder``.

    ``claimed`` is the text that a document is later said to have (by default its own).  Documents are ordered by
    ``doc_id`` (NULL first) within their language, languages by their bytes (NULL first).  Any field may
    be NULL.  Repeated rows are leaves of their own; equal ids go by digest.  Other columns are ignored.
    """
    text = F.col("text")
    # A language's tree is named so that no language sorts first and differs from an empty name.
    leaves = checkpointed(documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id", document_digest(text).alias("digest"),
        document_digest(text if claimed is None else claimed).alias("claimed")))
    leaves = checkpointed(_ranked(leaves))
    levels, subroots = _grow(leaves.select("tree", "place", "size", "digest"), f"{folder}/documents")

    # One row a language from here on.
    languages = checkpointed(subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("size"), "digest", F.col("tree").alias("language"), "level"))
    top_levels, top = _grow(languages.select("tree", "place", "size", "digest"), f"{folder}/languages")
    row = top.first()
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    subroots = checkpointed(_with_paths(languages, _descend(top_levels, top.withColumn("path", no_path))).select(
        F.col("language").alias("tree"), "digest", "level", "path"))
    found = (_with_paths(leaves, _descend(levels, subroots))
             .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
             .select("doc_id", "digest", "claimed", "subroot", F.reverse("path").alias("path")))
    return Manifest(row["digest"] if row else None, found)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, others: _digest(others["before"], node, others["after"]))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof, checked once more after some texts were tampered with.

    In one document of three (by the CRC-32 of its id) the letters A to Z are lower-cased before the check.
    """
    text, upper = F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    claimed = F.when(tampered, F.translate(text, upper, upper.lower())).otherwise(text)
    manifest = build_manifest(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "manifest"), claimed)
    siblings = F.transform("path", lambda others: F.concat(others["before"], others["after"]))
    return manifest.documents.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).cast("string").alias("root"),
        _digest(F.array_join(siblings, "")).alias("proof_sha256"), fold(F.col("claimed"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
