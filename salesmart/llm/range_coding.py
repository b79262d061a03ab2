"""Range asymmetric numeral systems over token ids, many lanes at a time.

A block deals its ids to lanes in turn.  Every lane has its own coder state and
all write to one stream of 32-bit words, so numpy codes one id of each lane per
step.  The coder runs backwards: what it wrote last is read first.  States and
stream position are kept at regular steps, and reading can start at any of
these checkpoints.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Frequencies add up to 2**SCALE; a vocabulary can have no more ids than that.
SCALE = 20
LANES, STEPS, CHECKPOINT_EVERY = 1024, 256, 64
_LEAST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE)
_SLOTS = np.uint64((1 << SCALE) - 1)


@dataclass
class FrequencyTable:
    """The ids that occur and their share of 2**SCALE; shared by all blocks coded with it."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        """Frequencies in proportion to the ids' counts, each at least 1."""
        symbols, counts = np.unique(ids, return_counts=True)
        frequencies = 1 + counts * ((1 << SCALE) - len(symbols)) // max(1, counts.sum())
        frequencies[counts.argmax()] += (1 << SCALE) - frequencies.sum()
        return cls(symbols.astype(np.uint32), frequencies.astype(np.uint32))

    def __post_init__(self) -> None:
        self.wide = self.frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.wide) - self.wide
        self.places = np.zeros(int(self.symbols.max()) + 1, np.int64)  # an id's position in the table
        self.places[self.symbols] = np.arange(len(self.symbols))


@dataclass
class Block:
    """Some ids as a stream of words, with ``checkpoints`` rows of (words left, lane states) and a checksum."""

    length: int
    checksum: int
    checkpoints: np.ndarray
    words: np.ndarray


def encode_block(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Code up to LANES * STEPS ids; at least one."""
    lanes = min(LANES, len(ids))
    steps = -(-len(ids) // lanes)
    symbols = np.full(steps * lanes, table.frequencies.argmax())  # the last step is filled up with the cheapest id
    symbols[:len(ids)] = table.places[ids]
    frequency = table.wide[symbols].reshape(steps, lanes)
    start = table.starts[symbols].reshape(steps, lanes)
    limit = frequency << np.uint64(63 - SCALE)
    state = np.full(lanes, _LEAST)
    words: list[np.ndarray] = []
    written, checkpoints = 0, []
    for step in range(steps - 1, -1, -1):
        full = state >= limit[step]
        words.append(state[full].astype(np.uint32))
        written += len(words[-1])
        state = np.where(full, state >> _WORD, state)
        times, rest = np.divmod(state, frequency[step])
        state = (times << _SCALE) + rest + start[step]
        if step % CHECKPOINT_EVERY == 0:
            checkpoints.append(np.concatenate([[np.uint64(written)], state]))
    return Block(len(ids), zlib.crc32(ids.astype("<u4").tobytes()), np.array(checkpoints[::-1]), np.concatenate(words))


def decode_steps(block: Block, table: FrequencyTable, slots: np.ndarray, checkpoint: int) -> np.ndarray:
    """The ids between one checkpoint and the next, without reading anything before."""
    at, state = int(block.checkpoints[checkpoint, 0]), block.checkpoints[checkpoint, 1:]
    lanes = len(state)
    steps = min(CHECKPOINT_EVERY, -(-block.length // lanes) - checkpoint * CHECKPOINT_EVERY)
    out = np.empty((steps, lanes), np.uint32)
    for step in range(steps):
        slot = state & _SLOTS
        symbol = slots[slot]
        out[step] = table.symbols[symbol]
        state = table.wide[symbol] * (state >> _SCALE) + slot - table.starts[symbol]
        low = np.flatnonzero(state < _LEAST)
        state[low] = state[low] << _WORD | block.words[at - len(low):at]
        at -= len(low)
    return out.ravel()


def decode_block(block: Block, table: FrequencyTable, slots: np.ndarray) -> np.ndarray:
    """All ids of a block; raises ValueError if they don't match its checksum."""
    parts = [decode_steps(block, table, slots, i) for i in range(len(block.checkpoints))]
    ids = np.concatenate(parts)[:block.length]
    if zlib.crc32(ids.astype("<u4").tobytes()) != block.checksum:
        raise ValueError("a block of token ids doesn't match its checksum")
    return ids


def slots_of(table: FrequencyTable) -> np.ndarray:
    """For each of the 2**SCALE slots, the position of its id in the table."""
    return np.repeat(np.arange(len(table.symbols)), table.frequencies)
