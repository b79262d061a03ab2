"""A tree stored as balanced parentheses, and a trie of sorted sequences in that form."""

from __future__ import annotations

import numpy as np

#: Parentheses per block, and questions that are looked up in one go.
BLOCK, TOGETHER = 64, 1 << 16


def _before(counts: np.ndarray) -> np.ndarray:
    """Running totals that leave out the place itself."""
    return np.cumsum(counts) - counts


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for every run of ``counts`` places."""
    return np.arange(counts.sum()) - np.repeat(_before(counts), counts)


class Parentheses:
    """Balanced parentheses with their excess (open minus closed so far) and, over blocks, a tree of its minima."""

    def __init__(self, is_open: np.ndarray):
        self.opens = np.flatnonzero(is_open)
        self.excess = np.cumsum(np.where(is_open, 1, -1))
        blocks = max(1, -(-len(is_open) // BLOCK))
        self._width = 1 << (blocks - 1).bit_length()
        padded = np.full(self._width * BLOCK, np.iinfo(np.int64).max)
        padded[:len(is_open)] = self.excess
        self._blocks = padded.reshape(-1, BLOCK)
        # Node i of the tree has children 2i and 2i + 1; the last ``_width`` nodes are the blocks.
        self._least = np.empty(2 * self._width, np.int64)
        self._least[self._width:] = self._blocks.min(axis=1)
        level = self._width // 2
        while level:
            below = self._least[2 * level:4 * level]
            self._least[level:2 * level] = np.minimum(below[::2], below[1::2])
            level //= 2
        leaf = is_open & ~np.append(is_open[1:], True)
        self._leaves = np.concatenate([[0], np.cumsum(leaf)])

    def _in_block(self, block: np.ndarray, target: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The first place in ``block`` past ``after`` whose excess is down to ``target``, or -1."""
        down = (self._blocks[block] <= target[:, None]) & (np.arange(BLOCK) > after[:, None])
        place = down.argmax(axis=1)
        return np.where(down[np.arange(len(place)), place], block * BLOCK + place, -1)

    def _find_close(self, opens: np.ndarray) -> np.ndarray:
        target, block = self.excess[opens] - 1, opens // BLOCK
        found = self._in_block(block, target, opens % BLOCK)
        far = np.flatnonzero(found < 0)
        target, node = target[far], block[far] + self._width
        climbing = np.ones(len(far), bool)
        while climbing.any():
            hit = climbing & (node % 2 == 0) & (self._least[node | 1] <= target)
            climbing &= ~hit
            node = np.where(hit, node + 1, np.where(climbing, node // 2, node))
        while (inner := node < self._width).any():
            left = np.where(inner, 2 * node, node)
            node = np.where(inner, left + (self._least[left] > target), node)
        found[far] = self._in_block(node - self._width, target, np.full(len(far), -1))
        return found

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one."""
        parts = [self._find_close(opens[at:at + TOGETHER]) for at in range(0, len(opens), TOGETHER)]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def leaves(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """How many pairs ``()`` start from place ``first`` to place ``last``."""
        return self._leaves[last + 1] - self._leaves[first]


class Trie:
    """The tree of all prefixes of some sorted sequences; nodes are numbered in preorder and node 0 is the root.

    ``tokens`` holds the tokens of all sequences one after the other, each a row of numbers, and ``sizes``
    the length of each sequence.  Sequences with equal beginnings must be neighbours, a prefix coming first.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        rows, starts = len(sizes), _before(sizes)
        #: Tokens that a sequence shares with the one before.
        self.shared = np.zeros(rows, np.int64)
        both = np.minimum(sizes[1:], sizes[:-1])
        row, place = np.repeat(np.arange(1, rows), both), _within(both)
        differs = np.flatnonzero((tokens[starts[row] + place] != tokens[starts[row - 1] + place]).any(axis=1))
        self.shared[1:] = both
        np.minimum.at(self.shared, row[differs], place[differs])

        opened, closed = sizes - self.shared, sizes - np.append(self.shared[1:], 0)
        opened[0] += 1
        closed[-1] += 1
        self.depth = np.repeat(self.shared + 1, opened) + _within(opened)
        self.depth[:opened[0]] -= 1
        #: The first sequence below each node, and the node where each sequence ends.
        self.first_row = np.repeat(np.arange(rows), opened)
        self.last_node = np.cumsum(opened) - 1
        #: The token that leads to each node (-1 for the root).
        self.token = starts[self.first_row] + self.depth - 1
        self.token[0] = -1

        runs = np.stack([opened, closed], axis=1).ravel()
        tree = Parentheses(np.repeat(np.arange(2 * rows) % 2 == 0, runs))
        close = tree.find_close(tree.opens)
        #: The first sequence and the first node that follow each node's subtree.
        self.end_row = np.repeat(np.arange(2 * rows) // 2, runs)[close] + 1
        self.end_node = np.arange(len(close)) + (close - tree.opens + 1) // 2
        self.leaves = tree.leaves(tree.opens, close)

        # A node's parent is the last node before it that is one level up.
        order = np.lexsort((np.arange(len(close)), self.depth))
        key = self.depth * len(close) + np.arange(len(close))
        self.parent = order[np.searchsorted(key[order], key - len(close)) - 1]
        self.parent[0] = -1
        self.children = np.bincount(self.parent[1:], minlength=len(close))

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """For every node the sum of ``values`` (one for each node) over its subtree, itself included."""
        totals = np.concatenate([[0], np.cumsum(values)])
        return totals[self.end_node] - totals[:-1]
