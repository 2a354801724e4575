"""A compressed full-text index of integer sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their first ``depth`` symbols, by prefix doubling."""
    rank, span = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-span or None] = rank[span:] + 1
        key = rank * (len(text) + 1) + following
        order = np.argsort(key, kind="stable")
        span *= 2
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if span >= min(depth, len(text)) or new[-1] == len(text) - 1:
            return order


class FMIndex:
    """Backward search over the Burrows-Wheeler transform, kept as a wavelet matrix.

    Each level of the matrix holds one bit of every symbol, packed, with the number of ones
    before each 64-bit word. ``text`` must end with a symbol that no pattern has, and patterns
    may be ``depth`` symbols long.
    """

    def __init__(self, text: np.ndarray, depth: int):
        bwt = text[sorted_suffixes(text, depth) - 1]
        self.size, bits = len(text), max(1, int(text.max()).bit_length())
        counts = np.bincount(text)
        self.first = np.cumsum(counts) - counts  # of each symbol's suffixes
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (bwt >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(128 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            bwt = np.concatenate([bwt[~ones], bwt[ones]])
        symbols = np.arange(len(counts))
        self.begin = self._descend(symbols, np.zeros(len(counts), np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after putting ``symbols`` before the patterns matched so far."""
        shift = self.first[symbols] - self.begin[symbols]
        return self._descend(symbols, low) + shift, self._descend(symbols, high) + shift


def repeated_intervals(text: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                       least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where pieces of ``text`` hold ``least`` or more symbols in a row that occur elsewhere in it too.

    A piece is ``text[start:end]`` and must not hold the symbols that separate pieces. For
    ends from right to left, backward search gives the longest match that has two or more
    occurrences. A long match settles all ends whose last ``least`` symbols lie inside it.
    Returns the number of the piece, and start and end in ``text``, of each match.
    """
    index = FMIndex(text, int((ends - starts).max(initial=1)))
    piece = np.flatnonzero(ends - starts >= least)
    begin, end = starts[piece], ends[piece]  # ``end`` is that of the match sought now
    at, low, high = end.copy(), np.zeros(len(piece), np.int64), np.full(len(piece), index.size)
    found = []
    while len(piece):
        new_low, new_high = index.extend(text[at - 1], low, high)
        matches = new_high - new_low >= 2
        at = at - matches
        stopped = ~matches | (at == begin)
        long = stopped & (end - at >= least)
        found.append((piece[long], at[long], end[long]))
        end = np.where(long, at + least - 1, np.where(stopped, end - 1, end))
        at = np.where(stopped, end, at)
        low, high = np.where(stopped, 0, new_low), np.where(stopped, index.size, new_high)
        going = end - begin >= least
        piece, begin, end, at, low, high = (v[going] for v in (piece, begin, end, at, low, high))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (piece, begin, end)
