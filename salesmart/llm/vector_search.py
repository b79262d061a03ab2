"""Approximate nearest neighbours on several shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along a space-filling
curve, where close vectors tend to be close in order.  One curve cuts many
neighbourhoods apart, so several are used, each with its own projection and
shift.  A query is compared with the vectors of the key windows around it on
every curve, by exact distance, and the best of all curves win.  How many windows
that takes depends on the data: it is read off the true neighbours of a few queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.ordering import running_totals
from salesmart.llm.tables import read_table
from salesmart.plans.storage import checkpointed

#: Projected dimensions, and bits of the grid in each.  The sample's range takes 2**SPAN cells; the rest is for
#: vectors beyond it.  Cells are so small that vectors in a dense cluster still differ in theirs.
DIMENSIONS, BITS, SPAN = 8, 40, 36


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (rows) with coordinates below 2**bits, as byte strings in order.

    Works down from the coarsest grid: a cell's half in each dimension turns or
    mirrors the part of the curve within it; a Gray code then joins the halves.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] ^= np.where(upper, below, swap)
            if i:
                axes[i] ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    planes = np.stack([axes >> bit & 1 for bit in range(bits - 1, -1, -1)]).astype(np.uint8)
    packed = np.ascontiguousarray(np.packbits(planes.reshape(-1, axes.shape[1]), axis=0).T)
    return packed.view(f"S{packed.shape[1]}")[:, 0]


@dataclass
class Curves:
    """For each curve a projection, and the offset and scale that put it on the grid."""

    projections: np.ndarray
    offsets: np.ndarray
    scales: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int, seed: int = 5) -> Curves:
        """Random orthogonal projections; the range of the sample lies anywhere in the middle of the grid."""
        random = np.random.default_rng(seed)
        width = sample.shape[1]
        projections = np.stack([np.linalg.qr(random.normal(size=(width, min(DIMENSIONS, width))))[0] for _ in range(curves)])
        shadows = sample @ projections
        low, high = shadows.min(axis=1), shadows.max(axis=1)
        scales = (1 << SPAN) / np.maximum(high - low, 1e-200)
        return cls(projections, (random.random(low.shape) + 0.5) * (1 << BITS) / 2 - low * scales, scales)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's key on every curve, one column per curve."""
        last = (1 << BITS) - 1
        return np.stack([hilbert_keys(np.clip(vectors @ p * s + o, 0, last).astype(np.int64), BITS)
                         for p, o, s in zip(self.projections, self.offsets, self.scales)], axis=1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of all vectors that have a direction and the table's usual length."""
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = doubles.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    return sound.join(F.broadcast(usual.select("length")), F.size("vector") == F.col("length"), "left_semi")


def _nearest(group: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The nearest candidates of each query within one window."""
    vectors = np.stack(group["vector"].to_numpy())
    ids = group["vec_id"].to_numpy()
    candidate = group["candidate"].to_numpy()
    near, near_ids = vectors[candidate], ids[candidate]
    found = []
    for query in np.flatnonzero(group["query"].to_numpy()):
        distance = np.sqrt(((near - vectors[query]) ** 2).sum(axis=1))
        distance[near_ids == ids[query]] = np.inf
        if len(distance) > neighbours:
            some = np.flatnonzero(distance <= np.partition(distance, neighbours - 1)[neighbours - 1])
        else:
            some = np.arange(len(distance))
        some = some[np.lexsort((near_ids[some], distance[some]))][:neighbours]
        some = some[np.isfinite(distance[some])]
        found.append(pd.DataFrame({"query_id": ids[query], "vec_id": near_ids[some], "score": distance[some]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _true_neighbours(candidates: DataFrame, trials: pd.DataFrame, neighbours: int) -> list[tuple[int, int]]:
    """The pairs of a query in ``trials`` and one of its nearest ``candidates``, by comparing it with all."""
    shared = candidates.sparkSession.sparkContext.broadcast(trials.assign(query=True, candidate=False))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _nearest(pd.concat([batch.assign(query=False, candidate=True), shared.value]), neighbours)

    found = candidates.select("vec_id", "vector").mapInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= neighbours)
    return [(row["query_id"], row["vec_id"]) for row in best.collect()]


def _reach(indexed: DataFrame, windows: DataFrame, neighbours: int, recall: float, trials: int) -> int:
    """How many windows to each side hold a share of ``recall`` of the true neighbours of some queries; at least 1."""
    rows = indexed.filter("query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(trials).select("vec_id", "vector").collect()
    if not rows:
        return 1
    pairs = _true_neighbours(indexed, pd.DataFrame(rows, columns=["vec_id", "vector"]), neighbours)
    places: dict[int, dict[int, int]] = {}
    for row in windows.filter(F.col("vec_id").isin(list({i for pair in pairs for i in pair}))).collect():
        places.setdefault(row["vec_id"], {})[row["curve"]] = row["window"]
    apart = [min(abs(window - places[other][curve]) for curve, window in places[query].items()) for query, other in pairs]
    return max(1, int(np.quantile(apart, recall, method="inverted_cdf"))) if apart else 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 10, curves: int = 8, window: int = 4096,
                       sample: int = 10_000, recall: float = 0.95, trials: int = 100) -> DataFrame:
    """The nearest other vectors of every row for which ``is_query`` (a condition on ``vec_id``) holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean
    distance), nearest first, equal distances by ``vec_id``.  On each curve a query
    meets its own window of ``window`` vectors and as many to both sides as it takes
    to find a share of ``recall`` of the true neighbours of ``trials`` queries.  That
    is a growing part of the table if its vectors have no structure.  The grid is
    fitted to ``sample`` vectors; all vectors are indexed.  Vectors that are
    NULL, zero, of another length than most, or hold NULL, NaN or infinity take
    no part.  A query with ``neighbours`` equals or more gets the first of their ids,
    however many there are.  Repeated rows count once.  An empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    fitted = [row["vector"] for row in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()]
    if not fitted:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(Curves.fit(np.array(fitted), curves))

    @F.pandas_udf("array<binary>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.keys(np.stack(batch.to_numpy())).tolist() if len(batch) else [], dtype=object)

    # Of equal vectors only the first ids can be an answer.  Where they fill one, it is known without a search.
    by_vector = Window.partitionBy("vector")
    first = (usable.withColumn("copy", F.dense_rank().over(by_vector.orderBy("vec_id")))
             .filter(F.col("copy") <= neighbours + 1).distinct()
             .withColumn("full", F.max("copy").over(by_vector) > neighbours))
    first = checkpointed(first)
    before = F.col("copy") - (F.col("vec_id") > F.col("query_id")).cast("int")
    known = (usable.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct()
             .join(first.filter("full").select("vec_id", "vector", "copy"), "vector").filter("vec_id <> query_id")
             .select("query_id", before.alias("rank"), "vec_id", F.lit(0.0).alias("score"))
             .filter(F.col("rank") <= neighbours))
    indexed = first.select("vec_id", "vector", (is_query & ~F.col("full")).alias("query"), F.lit(True).alias("candidate"))
    placed = indexed.select("vec_id", F.posexplode(keys("vector")).alias("curve", "key"))
    order = running_totals(placed, [F.asc("curve"), F.asc("key"), F.asc("vec_id")], [])
    windows = order.select("vec_id", "curve", F.floor((F.col("_pos") - 1) / window).alias("window"))

    reach = _reach(indexed, windows, neighbours, recall, trials)
    rows = windows.join(indexed, "vec_id")
    beside = rows.filter("query").select(
        "vec_id", "curve", F.explode(F.sequence(F.col("window") - reach, F.col("window") + reach)).alias("beside"),
        "window", "vector", "query", F.lit(False).alias("candidate"))
    beside = beside.filter("beside <> window").drop("window").withColumnRenamed("beside", "window")
    found = rows.unionByName(beside).groupBy("curve", "window").applyInPandas(
        lambda group: _nearest(group, neighbours), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    searched = best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= neighbours)
    return searched.unionByName(known).orderBy("query_id", "rank")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding, searched among all."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
