"""A range asymmetric numeral system for arrays of token ids.

Ids are dealt to lanes in turn, and every lane has its own 64-bit state, so one step codes a whole row
of ids. The lanes share one stream of 32-bit words. A block is decoded from its own states and words.
"""

from __future__ import annotations

import numpy as np

LANES = 2048
BITS = 20
LOW = np.uint64(1 << 31)
_B, _W, _MASK = np.uint64(BITS), np.uint64(32), np.uint64((1 << BITS) - 1)


class Table:
    """Static frequencies of the symbols that occur, scaled so that they sum to 2**20."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray) -> None:
        self.symbols, self.frequencies = symbols, frequencies
        self.wide = frequencies.astype(np.uint64)
        self.first = np.cumsum(self.wide) - self.wide
        self.slots = np.repeat(np.arange(len(symbols), dtype=np.uint32), frequencies)
        self.place = np.zeros(int(symbols.max(initial=0)) + 1, np.uint32)
        self.place[symbols] = np.arange(len(symbols))

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        scaled = 1 + counts * ((1 << BITS) - len(counts)) // counts.sum()
        scaled[np.argmax(scaled)] += (1 << BITS) - scaled.sum()
        return cls(symbols.astype("<u4"), scaled.astype("<u4"))


def encode(ids: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray]:
    """The states and words from which :func:`decode` makes ``ids`` again."""
    at = table.place[ids]
    frequency, first = table.wide[at], table.first[at]
    states, words = np.full(min(LANES, len(ids)), LOW), []
    for row in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        f, x = frequency[row : row + LANES], states[: len(ids) - row]
        full = x >= f << np.uint64(63 - BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _W, x)
        high = x // f
        states[: len(x)] = (high << _B) + (x - high * f) + first[row : row + LANES]
    return states, np.concatenate(words[::-1])


def decode(n: int, states: np.ndarray, words: np.ndarray, table: Table) -> np.ndarray:
    """The ``n`` ids of a block."""
    found, states, read = np.empty(n, np.uint32), states.copy(), 0
    for row in range(0, n, LANES):
        x = states[: n - row]
        slot = x & _MASK
        found[row : row + LANES] = at = table.slots[slot]
        x = table.wide[at] * (x >> _B) + slot - table.first[at]
        empty = np.flatnonzero(x < LOW)
        x[empty] = (x[empty] << _W) | words[read : read + len(empty)]
        states[: len(x)] = x
        read += len(empty)
    return table.symbols[found]
