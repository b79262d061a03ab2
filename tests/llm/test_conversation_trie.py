"""The conversation tree against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from salesmart.llm.conversation_trie import conversation_turns, prefix_trie, with_shared_openings
from salesmart.llm.parentheses import Parentheses

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def brute_force(rows, group=None, most=5):
    """Every node of the tree, counted from the whole conversations."""
    own = {}
    for conv_id, turn, role, text, _ in rows:
        own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv_id: [turn[2:] for turn in sorted(turns)] for conv_id, turns in own.items()}
    rebuilt = own
    if group:
        rebuilt = {}
        for conv_id, turns in own.items():
            taken = zlib.crc32(str(conv_id).encode()) % (most + 1)
            rebuilt[conv_id] = own.get(conv_id - conv_id % group, [])[:taken] + turns[taken:]
    members, children = {}, {}
    for conv_id, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    found = {}
    for path in sorted(members, key=len, reverse=True):
        below = [found[child] for child in children.get(path, ())]
        gain = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        ends = sorted(conv_id for conv_id in members[path] if len(rebuilt[conv_id]) == len(path))
        found[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                       len(below), sum(row[5] for row in below) or 1, gain + sum(row[6] for row in below),
                       hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(found.values())


def made_up_turns(n, seed=3):
    """Invented chat turns: shared openings, whole copies, ties, NULLs, gaps in the ids and one long conversation."""
    draw = random.Random(seed)
    rows = []
    for conv_id in range(n):
        if conv_id % 7 == 3:
            continue
        size = 150 if conv_id == 150 else draw.randint(1, 6)
        for turn in range(size):
            text = f"say {draw.choice('abé')}" if turn < 4 else draw.choice(["x" * 50, "", None, f"only {conv_id}"])
            rows.append((conv_id, None if draw.random() < 0.05 else turn, draw.choice(["user", "user", None]), text, "p"))
            if draw.random() < 0.03:
                rows.append(rows[-1])
    return rows + [(conv_id, 0, "user", "the same words", "p") for conv_id in range(1000, 1300)]


@pytest.mark.parametrize("group", [None, 100])
def test_every_node_is_right(spark, group):
    rows = made_up_turns(400)
    turns = conversation_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    if group:
        turns = with_shared_openings(turns, group, 5)
    got = sorted(map(tuple, prefix_trie(turns).collect()), key=lambda row: row[:2])
    assert got == brute_force(rows, group)


def test_few_rows_and_none(spark):
    one = [(5, None, None, None, None)]
    assert list(map(tuple, prefix_trie(conversation_turns(spark.createDataFrame(one, SCHEMA))).orderBy("depth").collect())) \
        == brute_force(one)
    lost = [(None, 1, "user", "a turn of no conversation", None)]
    assert prefix_trie(conversation_turns(spark.createDataFrame(lost, SCHEMA))).collect() == []
    assert prefix_trie(conversation_turns(spark.createDataFrame([], SCHEMA))).collect() == []


def test_matching_parentheses():
    draw = random.Random(1)
    shape, depth, stack, match = [True], 1, [0], {}
    while depth:
        opens = len(shape) < 5000 and draw.random() < 0.55
        if opens:
            stack.append(len(shape))
        else:
            match[stack.pop()] = len(shape)
        shape.append(opens)
        depth += 1 if opens else -1
    tree = Parentheses(np.array(shape))
    assert tree.find_close(tree.opens).tolist() == [match[place] for place in tree.opens.tolist()]
