"""Groups of near-duplicate documents, by MinHash signatures and exact set comparison.

1. Each text becomes its set of five-word shingles and a signature of
   ``COORDINATES`` minimum hashes.  Texts with equal sets form one class at once.
2. Classes are posted under each coordinate-value pair.  Two sets worth linking
   agree in ``MATCHES`` coordinates or more, so they meet in the rarest pairs of
   both; the frequent pairs at the end of each list are skipped and only
   counted.  This gives loose clusters.
3. Within a cluster full shingle sets decide, and the links that hold are
   followed to connected components.

Lists and clusters of any size are split into parts.  All parts are compared with
the first one, each in a task of its own, and then only what is still apart with
the rest.  A comparison starts from one member and drops all it reaches, so it
yields fewer links than members, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.tables import read_table, texts_of, whole_keys, written
from salesmart.plans.storage import checkpointed

#: Minimum hashes in a signature, and how many must agree.  Two sets with a similarity
#: of just 0.75 agree in fewer with a chance of about 3 in a million.
COORDINATES, MATCHES = 24, 8

#: Signatures, and shingles, in one block of a comparison.
BLOCK_SIGNATURES, BLOCK_SHINGLES = 1_000, 1_000_000

_FACTORS = np.random.default_rng(11).integers(1 << 62, size=(COORDINATES, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, words: int = 5) -> np.ndarray:
    """The distinct hashes of all runs of ``words`` words, sorted; of all words if there are fewer."""
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    runs = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash under each coordinate's mixing; coordinates never share values but by chance."""
    out = np.empty(COORDINATES, np.uint64)
    for i, (first, second) in enumerate(_FACTORS):
        mixed = hashes * first
        mixed ^= mixed >> np.uint64(31)
        out[i] = (mixed * second).min()
    return out.view(np.int64)


def _spanning_links(members: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever ``alike`` connects, at most one per member.

    ``alike(i, others)`` tells which of ``others`` are linked to ``i``.  A member
    that was reached is never compared as one of the others again.
    """
    left = np.arange(members)
    reached: list[int] = []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
        member = reached.pop()
        linked = alike(member, left)
        for other in left[linked].tolist():
            yield member, other
            reached.append(other)
        left = left[~linked]


def _signature_links(rows: pa.Table) -> Iterator[tuple[int, int]]:
    signatures = np.stack(rows["signature"].to_numpy())
    return _spanning_links(len(rows), lambda i, others: (signatures[others] == signatures[i]).sum(axis=1) >= MATCHES)


def _set_links(rows: pa.Table) -> Iterator[tuple[int, int]]:
    sets = [np.frombuffer(row, np.uint64) for row in rows["shingles"].to_pylist()]
    sizes = np.array([len(row) for row in sets])
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(distinct), bool)
    packed: dict = {"of": np.zeros(0, int)}

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        if not len(others):
            return np.zeros(0, bool)
        if not len(packed["of"]) or len(others) < len(packed["of"]) // 2:
            packed.update(of=others, text=np.concatenate([members[k] for k in others]),
                          starts=np.cumsum(sizes[others]) - sizes[others])
        marked[members[i]] = True
        common = np.add.reduceat(marked[packed["text"]], packed["starts"], dtype=np.int64)
        marked[members[i]] = False
        common = common[np.searchsorted(packed["of"], others)]
        return 100 * common >= 75 * (sizes[i] + sizes[others] - common)

    return _spanning_links(len(rows), alike)


def _compared(rows: DataFrame, links: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """``a`` and ``b`` (ids) for enough links to connect what is alike among rows with the same ``task``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "task"):
            tasks, ids = table["task"].to_numpy(), table["id"].to_numpy()
            bounds = np.concatenate([[0], np.flatnonzero(np.diff(tasks)) + 1, [len(tasks)]]).tolist()
            found = [(ids[start + a], ids[start + b]) for start, end in zip(bounds, bounds[1:]) if end - start > 1
                     for a, b in links(table.slice(start, end - start))]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long").distinct()


def _connected(rows: DataFrame, block: int, content: Callable[[DataFrame], DataFrame],
               links: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """``node`` and ``component`` of the ids that are alike to another with the same ``key``, links followed over all keys.

    ``rows`` has ``key``, ``id`` and ``weight``; ``content`` adds what ``links``
    compares.  Keys whose weight exceeds ``block`` are split into parts.  First all
    parts of a key meet part 0, which connects most of what is alike.  Then only ids
    outside the key's largest group meet the whole key again, so the work for a large
    group of copies grows with its size, not with its square.
    """
    def compared(dealt: DataFrame) -> DataFrame:
        met = content(dealt.filter(F.size("meets") > 0)).withColumn("meets", F.explode("meets"))
        task = F.xxhash64("key", F.least("part", "meets"), F.greatest("part", "meets"))
        return written(_compared(met.withColumn("task", task).drop("key", "part", "meets"), links))

    def part(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")

    keys = rows.groupBy("key").agg(F.ceil(F.sum("weight") / block).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    dealt = written(rows.join(keys.filter("n > 1").drop("n"), "key").withColumn("part", part("parts")))
    last = F.col("parts") - 1
    meets = F.when(F.col("part") == 0, F.sequence(F.least(F.lit(1), last), last)).otherwise(F.array(F.lit(0)))
    groups = connected_components(compared(dealt.select("key", "id", "part", meets.alias("meets"))))

    # Two parts have met each other already.
    split = (dealt.filter("parts > 2").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    sizes = split.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
    largest = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / block).cast("int").alias("others")).filter("others > 0")
    inside = F.col("component") == F.col("largest")
    end = F.col("parts") + F.col("others") - 1
    again = written(split.join(largest, "key").select(
        "key", "id", F.when(inside, F.col("part")).otherwise(F.col("parts") + part("others")).alias("part"),
        F.sequence(F.when(inside, F.col("parts")).otherwise(0), end).alias("meets")))
    if again.isEmpty():
        return groups
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.unionByName(compared(again)))


def _loose_clusters(classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of classes (``id``, ``signature``) whose signatures agree in ``MATCHES`` coordinates or more."""
    posted = classes.select("id", F.explode("signature").alias("value"))
    shared = posted.groupBy("value").agg(F.count(F.lit(1)).alias("posts")).filter("posts > 1")
    lists = (posted.join(shared, "value").groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct("posts", "value"))).alias("pairs")).filter(F.size("pairs") >= MATCHES))
    rarest = F.slice("pairs", 1, F.size("pairs") - (MATCHES - 1))
    prefix = lists.select("id", F.explode(rarest).alias("pair")).select(
        F.col("pair.value").alias("key"), "id", F.lit(1).alias("weight"))
    return _connected(prefix, BLOCK_SIGNATURES, lambda rows: rows.join(classes, "id"), _signature_links)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of near-duplicates of every document.

    Documents are linked when at least 75% of the distinct five-word shingles of
    both together are in both.  Words are runs without ASCII white space; A to Z
    count as lower case.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links lead to) and ``kept`` (it is the document itself).
    A text of fewer than five words has one shingle; a NULL text or one without
    words has none and is linked to nothing.  An empty table gives an empty
    result; columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = texts_of(documents)

    @F.pandas_udf("n_shingles long, digest binary, signature array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                found = shingles(text)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                             signature(found) if len(found) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])

    @F.pandas_udf("binary")
    def shingle_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingles(text).tobytes() for text in batch], dtype=object)

    sketches = checkpointed(texts.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))
    classes = checkpointed(sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles", "signature")
                           .agg(F.min("doc_id").alias("id")))
    clusters = _loose_clusters(classes.select("id", "signature")).select(F.col("node").alias("id"), F.col("component").alias("key"))
    members = clusters.join(classes, "id").select("key", "id", F.col("n_shingles").alias("weight"))

    def with_sets(rows: DataFrame) -> DataFrame:
        # One plan for small and large tables: cost measured on a small one then holds for a large one.
        sets = rows.hint("merge").join(texts.withColumnRenamed("doc_id", "id"), "id")
        return sets.withColumn("shingles", shingle_bytes("text")).drop("text")

    groups = _connected(members, BLOCK_SHINGLES, with_sets, _set_links).withColumnRenamed("node", "id")
    found = classes.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (sketches.join(found, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
