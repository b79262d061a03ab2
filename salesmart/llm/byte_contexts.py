"""Prediction by partial matching over bytes: how many bits a text costs under each of several frozen models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes that are looked up together.  It bounds memory, not what is read.
PIECE = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Codes:
    """Finds numbers in a fixed set: a hash table with open addressing, for whole arrays at once."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        bits = max(4, int(3 * len(codes)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._places = np.full(1 << bits, -1, np.int32)
        todo, slot = np.arange(len(codes), dtype=np.int32), self._slots(codes)
        while len(todo):
            free = self._places[slot] < 0
            self._places[slot[free]] = todo[free]
            lost = self._places[slot] != todo
            todo, slot = todo[lost], slot[lost] + 1 & self._mask

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (codes * _MIX >> self._shift).astype(np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The place of each code in the set, or -1."""
        slot = self._slots(codes)
        found = self._places[slot]
        todo = np.flatnonzero((found >= 0) & (self.codes[found] != codes)) if len(self.codes) else np.zeros(0, np.int64)
        while len(todo):
            slot[todo] = slot[todo] + 1 & self._mask
            found[todo] = self._places[slot[todo]]
            todo = todo[(found[todo] >= 0) & (self.codes[found[todo]] != codes[todo])]
        return found


def _codes(text: np.ndarray, order: int) -> list[np.ndarray]:
    """For each order the last ``order`` + 1 bytes up to every place, as one number; bytes before the start count as 0."""
    found = [text.astype(np.uint64)]
    for _ in range(order):
        before = np.concatenate([np.zeros(1, np.uint64), found[-1][:-1]])[:len(text)]
        found.append(before << np.uint64(8) | found[0])
    return found


@dataclass
class _Tree:
    """One language's contexts of one length: the strings seen (context and next byte), and the contexts alone."""

    strings: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def _learn(texts: list[bytes], order: int) -> list[_Tree]:
    """A context's counts give each byte that followed it a chance, and the escape as many counts as there were different ones.

    The escape's share is divided among the other bytes alone, by their chances after the shorter context.
    """
    per_text = [_codes(np.frombuffer(text, np.uint8), order) for text in texts]
    trees: list[_Tree] = []
    for length in range(order + 1):
        seen = np.concatenate([np.zeros(0, np.uint64), *(codes[length][length:] for codes in per_text)])
        strings, counts = np.unique(seen, return_counts=True)
        context, first = np.unique(strings >> np.uint64(8), return_index=True)
        kinds = np.diff(np.append(first, len(strings)))
        total = np.add.reduceat(counts, first) if len(first) else np.zeros(0, np.int64)
        if length:
            shorter = strings & np.uint64((1 << 8 * length) - 1)
            lower = trees[-1].chances[np.searchsorted(trees[-1].strings, shorter)]
        else:
            lower = np.full(len(strings), 1 / 256)
        rest = 1 - (np.add.reduceat(lower, first) if len(first) else np.zeros(0))
        escape = np.where((kinds < 256) & (rest > 1e-9), kinds, 0)
        whole = total + escape
        trees.append(_Tree(strings, counts / np.repeat(whole, kinds), context, escape / whole / np.maximum(rest, 1e-9)))
    return trees


class ContextModel:
    """Trees of the byte contexts that occur, up to ``order`` bytes long, for several languages.

    For every string that some language has seen, its cost in bits is worked out for all of them.  The model thus has a
    row for each different string in the learned texts, and grows with these alone.
    """

    def __init__(self, texts: dict[str, list[bytes]], order: int = 4):
        self.languages, self.order = sorted(texts), order
        trees = [_learn(texts[language], order) for language in self.languages]
        self._first = np.full((256, len(trees)), 8.0, np.float32)
        for column, tree in enumerate(trees):
            none = tree[0]
            if len(none.strings):
                chances = np.full(256, none.escapes[0] / 256)
                chances[none.strings.astype(np.int64)] = none.chances
                with np.errstate(divide="ignore"):
                    self._first[:, column] = np.minimum(-np.log2(chances), 64)
        self._levels = []
        lower_codes, lower_bits = None, self._first
        for length in range(1, order + 1):
            strings = np.unique(np.concatenate([np.zeros(0, np.uint64), *(tree[length].strings for tree in trees)]))
            contexts = np.unique(strings >> np.uint64(8))
            escapes = np.zeros((len(contexts), len(trees)), np.float32)
            shorter = strings & np.uint64((1 << 8 * length) - 1)
            below = shorter.astype(np.int64) if lower_codes is None else np.searchsorted(lower_codes, shorter)
            of = np.searchsorted(contexts, strings >> np.uint64(8))
            bits = np.empty((len(strings), len(trees)), np.float32)
            for column, tree in enumerate(trees):
                own = tree[length]
                with np.errstate(divide="ignore"):
                    escapes[np.searchsorted(contexts, own.contexts), column] = np.minimum(-np.log2(own.escapes), 64)
                bits[:, column] = lower_bits[below, column] + escapes[of, column]
                bits[np.searchsorted(strings, own.strings), column] = -np.log2(own.chances)
            self._levels.append((Codes(strings), bits, Codes(contexts), escapes))
            lower_codes, lower_bits = strings, bits

    def _costs(self, text: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Bits of each byte, for each language; ``place`` tells how many bytes of context it has."""
        codes = _codes(text, self.order)
        costs = np.zeros((len(text), len(self.languages)), np.float32)
        todo = np.arange(len(text))
        for length in range(self.order, 0, -1):
            strings, bits, contexts, escapes = self._levels[length - 1]
            able = place[todo] >= length
            looked_up = todo[able]
            found = strings.find(codes[length][looked_up])
            known = found >= 0
            costs[looked_up[known]] += bits[found[known]]
            missed = looked_up[~known]
            context = contexts.find(codes[length][missed] >> np.uint64(8))
            costs[missed[context >= 0]] += escapes[context[context >= 0]]
            todo = np.concatenate([missed, todo[~able]])
        costs[todo] += self._first[text[todo]]
        return costs

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's model (a column) needs for each whole text (a row)."""
        totals = np.zeros((len(texts), len(self.languages)))
        group: list[tuple[int, int, bytes]] = []
        size = 0

        def add_up() -> None:
            sizes = np.array([len(part) for _, _, part in group])
            starts = np.cumsum(sizes) - sizes
            text = np.frombuffer(b"".join(part for _, _, part in group), np.uint8)
            costs = self._costs(text, np.arange(len(text)) - np.repeat(starts, sizes))
            for (_, warm, _), start in zip(group, starts.tolist()):
                if warm:  # bytes that only serve as context have been counted before
                    costs[start:start + warm] = 0
            np.add.at(totals, [number for number, _, _ in group], np.add.reduceat(costs, starts, axis=0, dtype=np.float64))

        for number, text in enumerate(texts):
            for at in range(0, len(text), PIECE):
                warm = min(at, self.order)
                group.append((number, warm, text[at - warm:at + PIECE]))
                size += len(group[-1][2])
                if size >= PIECE:
                    add_up()
                    group, size = [], 0
        if group:
            add_up()
        return totals
