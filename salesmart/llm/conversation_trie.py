"""The tree of all beginnings that conversations share, and what caching them would save.

Conversations are sorted by their turns and cut into shards.  A shard's tree is
kept as balanced parentheses, where the matching parenthesis ends a subtree, so
members, leaves and savings are differences of running totals.  Only the first
and the last path of a shard can go on in its neighbours.  These paths
(the spines, two a shard) are merged in a tree of the same kind, whose totals go
back to the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.parentheses import Trie
from salesmart.llm.tables import read_table, ship_package, whole_text
from salesmart.plans.storage import checkpointed

#: Characters that stand for one turn in a conversation's path: 18 bytes of a digest in base 64.
TOKEN = 24

#: Ids of one node that travel in one row.
IDS = 1 << 16

_NONE = np.iinfo(np.int64).max
_NOBODY = hashlib.sha256().hexdigest()


def _turn() -> Column:
    """A turn as it is sorted and compared: number, role, how the text begins, digest of role and text, length."""
    role, text = whole_text("role"), whole_text("text")
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.struct("turn", role.alias("role"), F.left(text, F.lit(16)).alias("start"),
                    F.base64(F.unhex(F.left(digest, F.lit(36)))).alias("token"), F.char_length(text).alias("chars"))


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, as an array of structs with ``token`` and ``chars``.

    A turn without number comes first.  Turns with the same number go by role, then by text; repeated
    rows all count.  Rows without ``conv_id`` belong to no conversation and are left out.
    """
    return (conversations.filter(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(_turn())).alias("turns")))


def with_shared_openings(turns: DataFrame, group: int, most: int) -> DataFrame:
    """Give each conversation the opening of the first conversation of its ``group`` consecutive ids.

    The first h turns are replaced, h being the CRC-32 of the decimal id modulo ``most`` + 1.  If the group's
    first conversation is shorter, all of it is taken; if there is none, the h turns are just dropped.
    """
    first = turns.filter(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("opening_id"), F.slice("turns", 1, most).alias("opening"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    opening = F.coalesce(F.slice("opening", F.lit(1), taken), F.slice("turns", 1, 0))
    own = F.slice("turns", taken + 1, F.size("turns"))
    return (turns.withColumn("opening_id", F.col("conv_id") - F.col("conv_id") % group)
            .join(first, "opening_id", "left").select("conv_id", F.concat(opening, own).alias("turns")))


def _joined_ids(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _tokens(paths: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(path) // TOKEN for path in paths], np.int64)
    return np.frombuffer(b"".join(paths), np.uint64).reshape(-1, TOKEN // 8), sizes


_NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_SCHEMA = ("kind string, shard long, slot long, " + ", ".join(f"{name} long" for name in _NODE)
                 + ", ends_sha256 string, path binary, data binary")


def _batch(kind: str, size: int, **columns) -> pa.RecordBatch:
    """Rows of one kind; columns that it lacks are NULL."""
    arrays, fields = [], []
    for field in _SHARD_SCHEMA.split(", "):
        name, sort = field.split(" ")
        sort = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[sort]
        value = kind if name == "kind" else columns.get(name)
        arrays.append(pa.array(value, sort) if isinstance(value, (list, np.ndarray, pa.Array))
                      else pa.repeat(pa.scalar(value, sort), size))
        fields.append(pa.field(name, sort))
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard (kind ``node``), its spines (``spine``), and who ends on them (``ends``)."""
    ids, paths, chars = [], [], []
    for batch in batches:
        ids.append(batch["conv_id"].to_numpy())
        paths += batch["path"].to_pylist()
        chars.append(batch["chars"].flatten().to_numpy(zero_copy_only=False))
    if not paths:
        return
    shard, ids, chars = TaskContext.get().partitionId(), np.concatenate(ids), np.concatenate(chars).astype(np.int64)
    trie = Trie(*_tokens(paths))
    members = trie.end_row - trie.first_row
    edges = np.stack([trie.first_row, trie.end_row], axis=1).ravel()
    smallest = np.minimum.reduceat(np.append(ids, _NONE), edges)[::2]
    gain = (members - 1) * np.append(chars, 0)[trie.token]
    gain[0] = 0

    # What hangs below a spine is complete; a spine itself may go on in the next shard.
    left, right = trie.first_row == 0, trie.end_row == len(ids)
    spine = left | right
    slot = np.where(left, trie.depth, -trie.depth)
    saved = trie.subtree_sums(gain)
    inner = np.flatnonzero(~spine)
    above = trie.parent[inner]
    hanging = np.zeros((3, len(spine)), np.int64)
    on_spine = spine[above]
    for row, values in zip(hanging, (np.ones(len(spine), np.int64), trie.leaves, saved)):
        np.add.at(row, above[on_spine], values[inner[on_spine]])
    for side, of, path in ((0, left, paths[0]), (1, right, paths[-1])):
        nodes = np.flatnonzero(of)
        new = ~left[nodes] if side else np.ones(len(nodes), bool)
        stats = np.stack([np.where(new, members[nodes], 0), np.where(new, smallest[nodes], _NONE),
                          *(hanging[:, nodes] * new), np.append(chars, 0)[trie.token[nodes]], slot[nodes]])
        yield _batch("spine", 1, shard=shard, path=[path], data=[stats.astype("<i8").tobytes()])

    ends = np.full(len(spine), _NOBODY, object)
    bounds = np.flatnonzero(np.diff(trie.last_node, prepend=-1))
    for start, end in zip(bounds.tolist(), np.append(bounds[1:], len(ids)).tolist()):
        node = trie.last_node[start]
        if not spine[node]:
            ends[node] = hashlib.sha256(_joined_ids(ids[start:end])).hexdigest()
            continue
        for at in range(start, end, IDS):
            some = ids[at:min(at + IDS, end)]
            yield _batch("ends", 1, shard=shard, slot=[slot[node]], conv_id=[some[0]], data=[some.astype("<i8").tobytes()])

    for at in range(0, len(inner), IDS):
        some, over = inner[at:at + IDS], above[at:at + IDS]
        known = ~spine[over]
        yield _batch("node", len(some), shard=shard, slot=pa.array(slot[over], mask=known), conv_id=smallest[some],
                     depth=trie.depth[some], parent_conv_id=pa.array(smallest[over], mask=~known),
                     n_convs=members[some], n_children=trie.children[some], n_leaves=trie.leaves[some],
                     saved_tokens=saved[some], ends_sha256=pa.array(ends[some].tolist()))


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on all spines (kind ``node``), and for each shard and slot the node it became (``link``)."""
    rows = sorted(((path, shard, np.frombuffer(data, "<i8").reshape(7, -1)) for batch in batches for path, shard, data in
                   zip(*(batch[name].to_pylist() for name in ("path", "shard", "data")))), key=lambda row: row[:2])
    if not rows:
        return
    trie = Trie(*_tokens([row[0] for row in rows]))
    size = len(trie.depth)
    members, children, leaves, saved, chars = np.zeros((5, size), np.int64)
    smallest = np.full(size, _NONE)
    nodes, at, places = np.zeros(0, np.int64), 0, []
    for shared, last, (_, _, stats) in zip(trie.shared.tolist(), trie.last_node.tolist(), rows):
        nodes = np.concatenate([nodes[:shared + 1 if at else 0], np.arange(at, last + 1)])
        at = last + 1
        places.append(nodes)
        for total, values in zip((members, children, leaves, saved), stats[[0, 2, 3, 4]]):
            total[nodes] += values
        smallest[nodes] = np.minimum(smallest[nodes], stats[1])
        chars[nodes] = stats[5]
    chars[0] = 0
    children += trie.children
    leaves = trie.subtree_sums(leaves + (children == 0))
    saved = trie.subtree_sums(saved + (members - 1) * chars)
    above = pa.array(smallest[trie.parent], mask=trie.parent < 0)
    yield _batch("node", size, conv_id=smallest, depth=trie.depth, parent_conv_id=above, n_convs=members,
                 n_children=children, n_leaves=leaves, saved_tokens=saved)
    for nodes, (_, shard, stats) in zip(places, rows):
        own = stats[0] > 0
        yield _batch("link", int(own.sum()), shard=shard, slot=stats[6][own], conv_id=smallest[nodes[own]],
                     depth=trie.depth[nodes[own]])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, read piece by piece in ascending order."""
    node, digest, found = None, None, []
    for batch in batches:
        for conv_id, depth, data in zip(*(batch[name].to_pylist() for name in ("conv_id", "depth", "data"))):
            ids = _joined_ids(np.frombuffer(data, "<i8"))
            if node == (conv_id, depth):
                digest.update(b"," + ids)
                continue
            if node:
                found.append((*node, digest.hexdigest()))
            node, digest = (conv_id, depth), hashlib.sha256(ids)
    if node:
        found.append((*node, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)],
                                         names=["conv_id", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` (see ``conversation_turns``).

    A node stands for the first ``depth`` turns of its members; the root (depth 0) has every conversation, also
    those without turns.  Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (NULL for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree, itself
    included), ``saved_tokens`` (what storing each shared turn of the subtree once saves, in characters) and
    ``ends_sha256`` (of the ids, comma-joined in ascending order, of conversations that end here).
    ``conv_id`` and ``depth`` together are unique.  No conversations give no rows.

    A conversation is one row on its way, of about 30 bytes a turn.  The merge of the spines takes two paths for
    each shuffle partition; everything else is spread out, however many conversations begin alike.
    """
    ship_package(turns.sparkSession)
    paths = turns.select(
        "conv_id", F.array_join(F.transform("turns", lambda turn: turn["token"]), "").cast("binary").alias("path"),
        F.transform("turns", lambda turn: turn["chars"]).alias("chars"))
    shards = checkpointed(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                          .mapInArrow(_shard, _SHARD_SCHEMA))
    merged = checkpointed(shards.filter("kind = 'spine'").select("path", "shard", "data").repartition(1)
                          .mapInArrow(_merge_spines, _SHARD_SCHEMA))
    links = merged.filter("kind = 'link'").select("shard", "slot", F.col("conv_id").alias("node_id"), "depth")
    ends = (shards.filter("kind = 'ends'").select("shard", "slot", "conv_id", "data").join(links, ["shard", "slot"])
            .repartition("node_id", "depth").sortWithinPartitions("node_id", "depth", "conv_id")
            .select(F.col("node_id").alias("conv_id"), "depth", "data")
            .mapInArrow(_digest_ids, "conv_id long, depth long, ends_sha256 string"))

    below = (shards.filter("kind = 'node'").join(links.drop("depth"), ["shard", "slot"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "node_id")).select(*_NODE, "ends_sha256"))
    spines = (merged.filter("kind = 'node'").select(*_NODE).join(ends, ["conv_id", "depth"], "left")
              .select(*_NODE, F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256")))
    return below.unionByName(spines)


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all conversations, when each hundred of them share openings of up to five turns."""
    turns = conversation_turns(read_table(spark, tables_dir, "conversations"))
    return prefix_trie(with_shared_openings(turns, group=100, most=5))
