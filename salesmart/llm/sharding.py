"""Deal documents to shards of nearly equal bytes by histogram sorting.

Documents are ordered by a digest of their text, which mixes them and keeps
copies together.  The keys that bound the shards are found by counting: every
round counts exactly how many bytes lie below some candidate keys, and draws new
candidates where a bound is not close enough yet.  Only then are the texts moved, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, texts_of
from salesmart.plans.storage import checkpointed

#: Bytes that each document counts on top of its text.
OVERHEAD = 16

#: Bytes of one piece; a shard has as many pieces as it needs, so that no task holds a whole large one.
PIECE = 1 << 29

#: How far a bound may be off, as a part of a piece, and the candidates drawn for each bound in a round.
TOLERANCE, CANDIDATES = 0.005, 32

_KEY = "S16"


def _hex(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")


def _with_keys(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``size`` and ``key``: 8 bytes of the text's digest, then 8 of the id, in unsigned order."""
    least = F.lit(-2**63)
    doc_id = F.coalesce(F.col("doc_id"), least).bitwiseXOR(least)
    return texts_of(documents).withColumns({
        "size": F.octet_length("text").cast("long") + OVERHEAD,
        "key": F.unhex(F.concat(_hex(F.xxhash64("text")), _hex(doc_id)))})


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield np.array(batch["key"].to_pylist(), _KEY), batch["size"].to_numpy()


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each probe (sorted), and of all documents as the last entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, rows = np.zeros((2, len(probes) + 1), np.int64)
        for key, size in _arrays(batches):
            slot = np.searchsorted(probes, key, side="right")
            np.add.at(sizes, slot, size)
            rows += np.bincount(slot, minlength=len(rows))
        slot = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(sizes[slot]), pa.array(rows[slot])],
                                         names=["slot", "size", "n"])

    found = np.zeros((2, len(probes) + 1), np.int64)
    for slot, size, n in (keys.mapInArrow(count, "slot long, size long, n long")
                          .groupBy("slot").agg(F.sum("size"), F.sum("n")).collect()):
        found[:, slot] = size, n
    return tuple(np.cumsum(found, axis=1))


def _drawn(keys: DataFrame, probes: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Keys of documents between the probes, drawn by a hash of the key with the chance given for each gap."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _ in _arrays(batches):
            halves = key.view("<u8").reshape(-1, 2)
            mixed = (halves[:, 0] ^ halves[:, 1] * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
            chance = share[np.searchsorted(probes, key, side="right")]
            drawn = np.unique(key[(mixed >> np.uint64(11)) < chance * 2.0**53])
            yield pa.RecordBatch.from_arrays([pa.array(drawn.tolist(), pa.binary())], names=["key"])

    found = [bytes(row[0]) for row in keys.mapInArrow(draw, "key binary").distinct().collect()]
    return np.array(sorted(found), _KEY)


@dataclass(frozen=True)
class Bounds:
    """The keys that bound the pieces, and the number of documents below each."""

    keys: np.ndarray
    rows: np.ndarray


def find_bounds(keys: DataFrame, pieces: int) -> Bounds:
    """Bounds that cut ``keys`` (``key``, ``size``) into ``pieces`` ranges of nearly equal bytes.

    A bound is good when it is off by no more than ``TOLERANCE`` of a piece.  Of good ones the
    start of a group of equal texts is preferred, so a group is only cut where it must be.  If no key is
    good, because one document is larger than that, the nearest one is taken.
    """
    probes = np.zeros(0, _KEY)
    sizes, rows = _below(keys, probes)
    step = int(sizes[-1]) / pieces
    targets, tolerance = np.arange(1, pieces) * step, TOLERANCE * step
    while True:
        # Where each target lies, and how many documents lie there.
        gap = np.searchsorted(sizes[:-1], targets, side="right")
        near = np.stack([np.maximum(gap - 1, 0), np.minimum(gap, max(len(probes) - 1, 0))])
        off = np.abs(np.append(sizes[:-1], 0)[near] - targets) if len(probes) else np.full(near.shape, np.inf)
        is_open = off.min(axis=0) > tolerance
        wanted = np.bincount(gap[is_open], minlength=len(rows)) * CANDIDATES
        between = np.diff(rows, prepend=0)
        drawn = _drawn(keys, probes, wanted / np.maximum(between, 1)) if is_open.any() else probes[:0]
        more = np.union1d(drawn, np.array([key[:8] for key in drawn.tolist()], _KEY))
        more = np.setdiff1d(more[wanted[np.searchsorted(probes, more, side="right")] > 0], probes)
        if not len(more):
            break
        # Only the neighbours of each target and other good bounds are of further use.
        good = np.abs((sizes[:-1] + step / 2) % step - step / 2) <= tolerance
        if len(probes):
            good[near] = True
        probes = np.union1d(probes[good], more)
        sizes, rows = _below(keys, probes)
    if not len(probes):
        return Bounds(probes, rows[:0])
    best = near[off.argmin(axis=0), np.arange(len(targets))]
    whole = np.array([len(key) <= 8 for key in probes.tolist()])
    for i, target in enumerate(targets):
        low, high = np.searchsorted(sizes[:-1], [target - tolerance, target + tolerance])
        group = low + np.flatnonzero(whole[low:high])
        if len(group):
            best[i] = group[np.abs(sizes[group] - target).argmin()]
    best = np.sort(best)
    return Bounds(probes[best], rows[best])


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Every document with its ``shard`` (from 0) and its ``slot`` there (from 0, without gaps).

    Shards have nearly equal ``size``: bytes of text plus 16 for each document.  Returns ``doc_id``, ``text``
    (NULL as empty text), ``size``, ``shard`` and ``slot``; to store the shards, write the result partitioned by ``shard``.
    Equal texts stay in one shard unless that would unbalance the shards.  Rows with the same id and text can't be
    told apart and always stay together.  With fewer documents than shards some shards stay empty.
    """
    keyed = _with_keys(documents)
    keys = checkpointed(keyed.select("key", "size"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    each = max(1, -(-total // (shards * PIECE)))
    bounds = find_bounds(keys, shards * each)
    known = len(bounds.keys) > 0
    # Rows before each piece in its shard.
    rows = np.concatenate([[0], bounds.rows]) if known else np.zeros(shards * each, np.int64)
    before = rows - np.repeat(rows[::each], each)

    @F.pandas_udf("piece int, before long")
    def place(key: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(bounds.keys, np.array(key.tolist(), _KEY), side="right")
        return pd.DataFrame({"piece": piece.astype(np.int32), "before": before[piece]})

    # A partition gets exactly one piece, so a row's number in the partition is its number in the piece.
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return (keyed.withColumn("place", place("key"))
            .select("doc_id", "text", "size", "key", "place.piece", "place.before")
            .repartitionById(shards * each, "piece").sortWithinPartitions("key")
            .select("doc_id", "text", "size", F.floor(F.col("piece") / each).cast("int").alias("shard"),
                    (F.col("before") + within).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 40 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents"), 40).select(
        "doc_id", "size", F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
