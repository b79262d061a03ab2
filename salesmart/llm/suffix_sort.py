"""Sorting of suffixes in two steps: by their first bytes, then, where those are equal, by comparison with one of them."""

from __future__ import annotations

import numpy as np

#: Bytes that the shallow step sorts by, in keys of 8.
SHALLOW = 16


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns their order, and for each place in it the number of its group of
    equals.  Every suffix must have ``depth`` bytes, and ``depth`` exceed 16.  The
    shallow step sorts by whole keys of 8 bytes.  In groups that are still equal one
    member leads, and all others are compared with it to the full depth.  The first
    byte that differs, and its place, order them.  Members that agree in both go on
    as a group of their own.
    """
    words = np.ndarray(max(0, len(text) - 7), ">u8", np.ascontiguousarray(text), strides=(1,))
    keys = [words[starts + i].astype(np.uint64) for i in range(0, SHALLOW, 8)]
    order = np.lexsort(keys[::-1])
    changed = np.zeros(len(order), bool)
    for key in keys:
        changed[1:] |= np.diff(key[order]) != 0
    bounds = changed
    if len(bounds):
        bounds[0] = True
    open_ = np.arange(len(order))
    while True:
        # Only groups of two and more go deeper.
        group = np.cumsum(bounds)[open_]
        alone = np.bincount(group)[group] == 1 if len(group) else np.zeros(0, bool)
        open_, group = open_[~alone], group[~alone]
        if not len(open_):
            break
        first = np.flatnonzero(np.diff(group, prepend=-1))
        leader = np.repeat(first, np.diff(np.append(first, len(group))))
        tails = text[starts[order[open_]][:, None] + np.arange(SHALLOW, depth)]
        leading = tails[leader]
        differs = tails != leading
        place = differs.argmax(axis=1)
        row = np.arange(len(place))
        byte, other = tails[row, place].astype(np.int64), leading[row, place].astype(np.int64)
        # Before the leader: smaller bytes, the earlier the place the further away.  After it: the reverse.
        width = depth * 256
        branch = np.where(byte < other, place * 256 + byte - width, np.where(byte > other, width - place * 256 + byte, 0))
        within = np.lexsort((branch, group))
        order[open_] = order[open_[within]]
        branch, group = branch[within], group[within]
        bounds[open_[1:]] |= (np.diff(branch) != 0) & (np.diff(group) == 0)
        # Those equal to their leader are done.
        open_ = open_[branch != 0]
    return order, np.cumsum(bounds)
