"""A minimal acyclic transducer from words to numbers, as plain arrays.

States with the same endings are shared, so a word's number can't be kept in
its last state.  Each edge carries how many words come before those it leads
to; the sum along a word's path is its position in sorted order.  That
position picks the word's output from a flat table.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Mapping, Sequence

import numpy as np

_FIELDS = (("keys", "<u4"), ("targets", "<i4"), ("before", "<i4"), ("final", "<i4"), ("starts", "<i4"), ("outputs", "<u4"))


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile words (not empty) and their output ids into one block of bytes."""
    words = sorted(entries)
    shared: dict[tuple, int] = {}
    sizes: list[int] = []  # words that end in or below each state

    def freeze(final: bool, edges: list[tuple[int, int]]) -> int:
        state = (final, *edges)
        if state not in shared:
            shared[state] = len(sizes)
            sizes.append(final + sum(sizes[target] for _, target in edges))
        return shared[state]

    # The open path of the last word: [is a word's end, finished edges] for each of its prefixes.
    path: list[list] = [[False, []]]
    last = b""
    for word in [*words, b""]:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        while len(path) > common + 1:
            state = freeze(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path += [[False, []] for _ in word[common:]]
        if word:
            path[-1][0] = True
        last = word
    root = freeze(*path[0])

    keys, targets, before = [], [], []
    for (final, *edges), state in shared.items():
        seen = int(final)
        for byte, target in edges:
            keys.append(state << 8 | byte)
            targets.append(target)
            before.append(seen)
            seen += sizes[target]
    order = np.argsort(np.array(keys, "<u4"), kind="stable")
    lengths = np.array([0] + [len(entries[word]) for word in words])
    arrays = {
        "keys": np.array(keys, "<u4")[order], "targets": np.array(targets, "<i4")[order],
        "before": np.array(before, "<i4")[order],
        "final": np.array([root] + [final for final, *_ in shared], "<i4"),
        "starts": np.cumsum(lengths), "outputs": np.array([i for word in words for i in entries[word]]),
    }
    parts = [np.ascontiguousarray(arrays[name], kind).tobytes() for name, kind in _FIELDS]
    return np.array([len(part) for part in parts], "<i8").tobytes() + b"".join(parts)


class Lexicon:
    """A compiled lexicon, memory-mapped from an unnamed file of the process that reads it."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        at = 8 * len(_FIELDS)
        for (name, kind), size in zip(_FIELDS, np.frombuffer(self._map, "<i8", len(_FIELDS)).tolist()):
            setattr(self, f"_{name}", np.frombuffer(self._map, kind, size // 4, at))
            at += size

    def numbers(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's position in the lexicon, -1 if it isn't there; all words take each step together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), self._final[0], np.int64)
        number = np.zeros(len(words), np.int64)
        live = np.flatnonzero(lengths > 0) if len(self._keys) else np.zeros(0, np.int64)
        found = np.full(len(words), -1, np.int64)
        step = 0
        while len(live):
            wanted = (state[live] << 8 | text[starts[live] + step]).astype(np.uint32)
            edge = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
            there = self._keys[edge] == wanted
            live, edge = live[there], edge[there]
            state[live] = self._targets[edge]
            number[live] += self._before[edge]
            step += 1
            over = lengths[live] == step
            ended = live[over]
            word_ends = ended[self._final[1 + state[ended]] == 1]
            found[word_ends] = number[word_ends]
            live = live[~over]
        return found

    def output(self, number: int) -> np.ndarray:
        """The ids of the word at a position."""
        return self._outputs[self._starts[number]:self._starts[number + 1]]
