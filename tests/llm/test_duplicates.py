"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
from helpers import by_id, documents, invented_texts
from pyspark.sql import functions as F

from salesmart.llm.exact_dedup import exact_duplicates
from salesmart.llm.near_dedup import _connected, near_duplicates
from salesmart.llm.passage_dedup import home_column, homes_of, join_ranges, remove_repeated_passages
from salesmart.llm.suffix_sort import sort_suffixes

TEXTS = invented_texts(90, seed=4)
TEXTS += [" ".join(TEXTS[40].split(" ")), (TEXTS[41] or "").replace(" ", "\n "), TEXTS[8]]


def test_exact_copies(spark):
    bare = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in TEXTS]
    want = {}
    for i, text in enumerate(bare):
        group = [k for k, other in enumerate(bare) if other == text]
        keep = min(group, key=lambda k: (-len(TEXTS[k] or ""), k))
        want[i * 3] = (keep * 3, len(group), keep == i, hashlib.sha256(text.encode()).hexdigest())
    assert by_id(exact_duplicates(documents(spark, TEXTS))) == want


def test_negative_ids_and_many_copies(spark):
    rows = [(i - 200, "the same text", None) for i in range(400)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, digest string"))
    assert {(row.keep_id, row.group_size) for row in got.collect()} == {(-200, 400)}


def test_near_copies(spark):
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    want = {i * 3: (len(sets[i]), component[i] * 3, component[i] == i) for i in range(len(TEXTS))}
    assert by_id(near_duplicates(documents(spark, TEXTS))) == want


def test_split_groups_are_connected_like_whole_ones(spark):
    """Numbers are alike when they differ by one; each key holds a long run of them and some further on."""
    def links(rows):
        values = rows["value"].to_pylist()
        return [(a, b) for a, b in combinations(range(len(values)), 2) if abs(values[a] - values[b]) <= 1]

    values = [*range(60), *range(70, 75), 80, 90, 91, 95, *range(200, 203)]
    rows = [(0 if value < 100 else 1, value, 1) for value in values] + [(2, 74, 1), (2, 75, 1), (3, 500, 1)]
    content = spark.createDataFrame([(value, value) for value in {*values, 75, 500}], "id long, value long")
    want = {value: value - 1 for value in [*values, 75] if {value - 1, value + 1} & {*values, 75}}
    for value in sorted(want):
        want[value] = want.get(value - 1, value)
    for block in (100, 7, 1):
        got = _connected(spark.createDataFrame(rows, "key long, id long, weight int"), block, lambda part: part.join(content, "id"), links)
        assert {row.node: row.component for row in got.collect()} == want


def test_repeated_passages(spark):
    line = "Everyone may copy this line, which was made up for the test, and pass it on unchanged. "
    texts = TEXTS + [f"{'-' * i * 7}{line}{i}{line[i:]}" for i in range(40)]
    seen: dict[bytes, int] = {}
    want = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 49):
            if seen.setdefault(data[start:start + 50], i) < i:
                gone[start:start + 50] = [True] * 50
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        runs = sum(out and not before for before, out in zip([False, *gone], gone))
        want[i * 3] = (len(data), sum(gone), runs, kept)
    for crowd in (1_000, 5, 1):  # from no shared passage thinned out to all of them
        got = by_id(remove_repeated_passages(documents(spark, texts), crowd))
        assert {i: (*row[:3], bytes(row[3])) for i, row in got.items()} == want


def test_empty_tables(spark):
    none = documents(spark, TEXTS).limit(0)
    for operator in (exact_duplicates, near_duplicates, remove_repeated_passages):
        assert operator(none).collect() == []


def test_suffixes_are_sorted_and_grouped():
    draw = np.random.default_rng(2)
    for repeats in (0.02, 0.5):
        text = np.where(draw.random(900) < repeats, draw.integers(0, 255, 900), 97).astype(np.uint8)
        order, group = sort_suffixes(text, np.arange(850), 50)
        found = [text[i:i + 50].tobytes() for i in order]
        assert found == sorted(found)
        assert [a == b for a, b in zip(found, found[1:])] == [a == b for a, b in zip(group, group[1:])]


def test_ranges_are_joined_and_homes_agree(spark):
    owner, start, end = (np.array(column) for column in zip((7, 5, 60), (7, 60, 110), (2, 0, 50), (7, 200, 250), (7, 10, 20), (2, 51, 101)))
    assert [column.tolist() for column in join_ranges(owner, start, end)] == [[2, 2, 7, 7], [0, 51, 5, 200], [50, 101, 110, 250]]
    assert [len(column) for column in join_ranges(*np.zeros((3, 0), np.int64))] == [0, 0, 0]
    ids = [0, 1, 64, 12345678901, -3, -2**63, 2**63 - 1]
    column = home_column(F.col("id"), 37)
    assert [row[0] for row in spark.createDataFrame([(i,) for i in ids], "id long").select(column).collect()] == homes_of(np.array(ids), 37).tolist()
