"""FM-index over a sequence of integers, queried for many patterns at once.

The Burrows-Wheeler transform is held in a wavelet tree, stored level by level
as packed bits with block counts. Each step of a backward search is a handful of
numpy operations over all patterns that are still alive.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector with constant-time rank."""

    def __init__(self, bits: np.ndarray):
        n = len(bits)
        packed = np.packbits(np.pad(bits, (0, 64 - n % 64)), bitorder="little")
        self.words = packed.view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = n - int(ones.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Order of all suffixes, by prefix doubling; ``depth`` stops after that many symbols.

    Each round sorts only suffixes that earlier rounds left tied.
    """
    n = len(text)
    order = np.argsort(text)
    rank = np.zeros(n + 1, np.int64)
    sorted_text = text[order]
    heads = np.flatnonzero(np.r_[True, sorted_text[1:] != sorted_text[:-1]]) if n else order
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n))) + 1
    width = 1
    slots = np.arange(n)
    while len(slots) and width < (depth or n):
        # Slots of the order whose group has more than one suffix.
        group = rank[order[slots]]
        alone = np.r_[True, group[1:] != group[:-1]] & np.r_[group[1:] != group[:-1], True] if len(slots) else slots
        slots, group = slots[~alone], group[~alone]
        suffixes = order[slots]
        follow = rank[np.minimum(suffixes + width, n)]
        key = group * (n + 2) + follow
        by = np.argsort(key)
        order[slots], key = suffixes[by], key[by]
        heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else by
        rank[order[slots]] = np.repeat(slots[heads], np.diff(np.append(heads, len(key)))) + 1
        width *= 2
    return order


class FMIndex:
    """Index over ``text``, whose symbols are 1 to ``top`` (its maximum unless given); 0 ends it.

    ``sample`` keeps every such position, from which occurrences are located.
    With ``depth``, suffixes are ordered by that many symbols only. That is
    enough to find patterns of up to ``depth`` symbols, but not to locate them
    by walking, so ``order`` (all positions) is kept instead of a sample.
    """

    def __init__(self, text: np.ndarray, top: int = 0, sample: int = 16, depth: int | None = None):
        text = np.append(text.astype(np.int64), 0)
        order = suffix_array(text, depth)
        last = text[order - 1]
        self.size = len(text)
        top = max(top, int(text.max()))
        self.levels: list[Bits] = []
        row = last
        first = np.arange(top + 1)
        begin = np.zeros(top + 1, np.int64)
        for shift in reversed(range(max(1, top.bit_length()))):
            one = (row >> shift) & 1 == 1
            bits = Bits(one)
            self.levels.append(bits)
            row = np.concatenate([row[~one], row[one]])
            ones = bits.rank(begin)
            begin = np.where((first >> shift) & 1 == 1, bits.zeros + ones, begin - ones)
        counts = np.bincount(text, minlength=top + 1)
        #: What turns a symbol's place in the lowest level into its place among sorted suffixes.
        self.shift = np.cumsum(counts) - counts - begin
        if depth:
            self.order = order
        else:
            self.sample = sample
            kept = order % sample == 0
            self.sampled, self.positions = Bits(kept), order[kept]

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in enumerate(self.levels):
            one = (symbols >> (len(self.levels) - 1 - level)) & 1 == 1
            ones = bits.rank(at)
            at = np.where(one, bits.zeros + ones, at - ones)
        return at + self.shift[symbols]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with a symbol and go on as those in [low, high)."""
        return self._descend(symbols, low), self._descend(symbols, high)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray, settled: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns ``symbols[end - length : end]``; empty where there is none.

        A search also ends once ``settled`` suffixes or fewer are left. With 1, patterns
        known to occur stop at the end of their only occurrence.
        """
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        alive, done = np.arange(len(ends)), 0
        while len(alive):
            low[alive], high[alive] = self.extend(symbols[ends[alive] - 1 - done], low[alive], high[alive])
            done += 1
            alive = alive[(high[alive] - low[alive] > settled) & (lengths[alive] > done)]
        return low, high

    def longest_matches(
        self, symbols: np.ndarray, ends: np.ndarray, most: int, own: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of a sequence that is itself part of the text.

        For each place, the length of the longest run that ends there and occurs more than
        ``own`` times, up to ``most``, and the range of the suffixes that begin with it.
        """
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        lengths, alive = np.zeros(len(ends), np.int64), np.arange(len(ends))
        for done in range(most):
            first, last = self.extend(symbols[ends[alive] - 1 - done], low[alive], high[alive])
            again = last - first > own[alive]
            alive = alive[again]
            low[alive], high[alive], lengths[alive] = first[again], last[again], done + 1
        return lengths, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix, by stepping back to a sampled one."""
        out = np.zeros(len(rows), np.int64)
        which, steps = np.arange(len(rows)), 0
        rows = rows.copy()
        while len(which):
            known = self.sampled.get(rows)
            out[which[known]] = self.positions[self.sampled.rank(rows[known])] + steps
            which, rows = which[~known], rows[~known]
            rows = self._descend(self._symbols(rows), rows)
            steps += 1
        return out

    def _symbols(self, at: np.ndarray) -> np.ndarray:
        """Symbol before each suffix."""
        symbol = np.zeros(len(at), np.int64)
        for bits in self.levels:
            one, ones = bits.get(at), bits.rank(at)
            symbol = symbol * 2 + one
            at = np.where(one, bits.zeros + ones, at - ones)
        return symbol
