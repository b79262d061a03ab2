"""The byte models against prediction by partial matching written out with dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import byte_contexts
from salesmart.llm.byte_contexts import Codes, ContextModel


def chance(counts, context, byte):
    """The chance of a byte after a context, by the counts of one language."""
    seen = counts.get(context)
    if not seen:
        return chance(counts, context[1:], byte) if context else 1 / 256
    total, kinds = sum(seen.values()), len(seen)

    def shorter(other):
        return chance(counts, context[1:], other) if context else 1 / 256

    escape = kinds if kinds < 256 else 0
    if byte in seen:
        return seen[byte] / (total + escape)
    return escape / (total + escape) * shorter(byte) / (1 - sum(shorter(other) for other in seen))


def code_length(samples, text, order):
    counts = {}
    for sample in samples:
        for i, byte in enumerate(sample):
            for size in range(min(i, order) + 1):
                counts.setdefault(sample[i - size:i], Counter())[byte] += 1
    return -sum(math.log2(chance(counts, text[max(0, i - order):i], byte)) for i, byte in enumerate(text))


@pytest.mark.parametrize("order", [1, 4])
def test_code_lengths(monkeypatch, order):
    monkeypatch.setattr(byte_contexts, "PIECE", 50)
    draw = random.Random(2)
    samples = {"a": [b"the cat and the dog and the hen", b"a\0\0b"], "b": ["le chat été, 漢字".encode(), bytes(range(256))], "c": [b"z"]}
    texts = [b"", b"the", b"\0\0", "le chien 漢".encode(), bytes(draw.choices(b"thea ndl", k=230)), b"dog", bytes(range(255, -1, -1))]
    got = ContextModel(samples, order).code_lengths(texts)
    want = [[code_length(samples[name], text, order) for name in "abc"] for text in texts]
    assert np.allclose(got, want, rtol=1e-4, atol=1e-3)


def test_every_byte_counts():
    """Two languages that differ in rare bytes alone."""
    rare = {name: [bytes(range(start, start + 8)) * 3 + bytes(range(128))] for name, start in (("x", 200), ("y", 240))}
    lengths = ContextModel(rare).code_lengths([bytes(range(200, 208)), bytes(range(240, 248))])
    assert lengths[0, 0] < lengths[0, 1] and lengths[1, 1] < lengths[1, 0]


def test_codes_are_found():
    codes = np.unique(np.random.default_rng(1).integers(0, 2**40, 5000).astype(np.uint64))
    table = Codes(codes)
    assert (table.find(codes) == np.arange(len(codes))).all()
    assert (table.find(np.setdiff1d(np.arange(1000, dtype=np.uint64), codes)) == -1).all()
    assert Codes(codes[:0]).find(codes[:3]).tolist() == [-1, -1, -1]
