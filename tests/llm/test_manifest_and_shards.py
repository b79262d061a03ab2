"""The manifest against trees built by hand, and the balance, order and completeness of shards."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from salesmart.llm.merkle_manifest import build_manifest, document_manifest, fold
from salesmart.llm.sharding import shard_documents

from helpers import invented_texts

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, size string, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (*row[:4], text)))


def tree(nodes):
    """The top of a tree, and for each leaf the siblings it passes on the way up."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, joined = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for i in range(len(run)):
                for member in groups[at + i]:
                    proofs[member].append((run[:i], run[i + 1:]))
            upper.append(sha(*run))
            joined.append(sum(groups[at:at + 8], []))
        nodes, groups = upper, joined
    return nodes[0], proofs


def expected(rows, claim):
    by_lang = {}
    for row in rows:
        by_lang.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(row)
    langs = [sorted(by_lang[lang], key=lambda row: (row[0] is not None, row[0] or 0, leaf(row, row[4]))) for lang in sorted(by_lang)]
    trees = [tree([leaf(row, row[4]) for row in group]) for group in langs]
    root, upper = tree([top for top, _ in trees])
    found = []
    for group, (top, proofs), above in zip(langs, trees, upper):
        for row, proof in zip(group, proofs):
            path, node = proof + above, leaf(row, claim(row))
            for before, after in path:
                node = sha(*before, node, *after)
            siblings = sha(*(digest for before, after in path for digest in (*before, *after)))
            found.append((row[0], leaf(row, row[4]), top, root, siblings, node, node == root))
    return found


def result(manifest):
    siblings = F.array_join(F.transform("path", lambda others: F.concat(others["before"], others["after"])), "")
    node = fold(F.col("claimed"), F.col("path"))
    return list(map(tuple, manifest.documents.select(
        "doc_id", "digest", "subroot", F.lit(manifest.root), F.sha2(siblings, 256), node, node == F.lit(manifest.root)).collect()))


def made_up_rows(n):
    """Invented documents in uneven languages, one of them with a single document."""
    texts = invented_texts(n)
    langs = ["en"] * 6 + ["", "zü", None, "de"]
    return [(i * 7 % 1009, None if i % 5 == 0 else f"s{i % 3}", "xx" if i == 4 else langs[i % 10], None if i % 9 == 0 else i,
             text, "p", "q", "r") for i, text in enumerate(texts)]


@pytest.mark.parametrize("n", [1, 9, 300])
def test_manifest(spark, out_dir, n):
    rows = made_up_rows(n)
    if n > 100:  # repeated rows, and rows without an id
        rows += [rows[20]] * 20 + [(None, *rows[1][1:])] * 2
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(4), out_dir, lower)
    want = expected(rows, lambda row: row[4] and row[4].translate({i: i + 32 for i in range(65, 91)}))
    assert sorted(result(manifest), key=str) == sorted(want, key=str)


def test_manifest_of_nothing(spark, out_dir):
    manifest = build_manifest(spark.createDataFrame([], SCHEMA), out_dir)
    assert manifest.root is None and manifest.documents.collect() == []


def test_only_changed_documents_fail_the_check(spark, tables_root):
    rows = document_manifest(spark, f"{tables_root}/sf0.001").collect()
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{tables_root}/sf0.001/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for row in rows:
        changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and any("A" <= char <= "Z" for char in texts[row.doc_id] or "")
        assert row.verified == (not changed)


@pytest.mark.parametrize("copies", [0, 3000])
def test_shards_are_even_and_whole(spark, copies):
    """With ``copies``, half of all documents are one text."""
    texts = [f"{i} {'word ' * (i % 40)}" for i in range(3000)] + ["the same made-up text " * 5] * copies + [None, "", "é" * 3000]
    rows = [(i * 3, None, None, None, text, "p", "q", "r") for i, text in enumerate(texts)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), 7).collect()
    assert sorted((row.doc_id, row.text) for row in got) == [(row[0], row[4] or "") for row in rows]
    assert all(row.size == len(row.text.encode()) + 16 for row in got)
    shards = {}
    for row in got:
        shards.setdefault(row.shard, []).append(row)
    assert sorted(shards) == list(range(7))
    even = sum(row.size for row in got) / 7
    for members in shards.values():
        assert sorted(row.slot for row in members) == list(range(len(members)))
        assert abs(sum(row.size for row in members) - even) < 0.02 * even + 6016
    again = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), 7).collect()
    assert {row[:1] + row[3:] for row in map(tuple, got)} == {row[:1] + row[3:] for row in map(tuple, again)}


def test_small_copies_stay_together(spark):
    texts = [f"text {i // 2}" + " and more" * 20 for i in range(4000)]
    rows = [(i, None, None, None, text, "p", "q", "r") for i, text in enumerate(texts)]
    places = {}
    for row in shard_documents(spark.createDataFrame(rows, SCHEMA), 5).collect():
        places.setdefault(row.text, set()).add(row.shard)
    assert all(len(shards) == 1 for shards in places.values())


def test_few_documents_and_none(spark):
    rows = [(1, None, None, None, "one", "p", "q", "r")] * 3 + [(None, None, None, None, None, "p", "q", "r")]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), 10).collect()
    assert sorted(row.text for row in got) == ["", "one", "one", "one"]
    assert shard_documents(spark.createDataFrame([], SCHEMA), 10).collect() == []


def test_large_shards_have_several_pieces(spark, monkeypatch):
    monkeypatch.setattr("salesmart.llm.sharding.PIECE", 5000)
    rows = [(i, None, None, None, f"{i} " * 10, "p", "q", "r") for i in range(2000)]
    shards = {}
    for row in shard_documents(spark.createDataFrame(rows, SCHEMA), 3).collect():
        shards.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values()) and len(shards) == 3
