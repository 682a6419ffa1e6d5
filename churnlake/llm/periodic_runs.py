"""Finding and collapsing stretches in which a text repeats the same words over and over.

A run is a stretch of words that repeats with its smallest period, several times, and that
no neighbouring word continues. The search looks for maximal pairs: two places from
which the same words follow, with different words before and behind. If they lie closer
than the shared words are long, the words between them repeat, and the pair spans a
run exactly: nothing needs to be extended.

Pairs come from the LCP intervals of the sorted suffixes, taken from the longest
shared words to the shortest. An interval keeps the places of its suffixes in
order, each with its class, the word before it. When two intervals join, each place of
the smaller one looks up its neighbours in the larger one. Farther places need no
look: with one in between, the period would be smaller.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
from pyspark.sql import DataFrame

from churnlake.llm.texts import BlockWords, column_bytes, covered, map_blocks, mix, with_columns

#: Words that a run has at least.
MIN_LENGTH = 6
#: How often a run has its period at least.
MIN_PERIODS = 4
#: Text whose words are sorted at a time; a longer text stands alone.
BLOCK_BYTES = 1_000_000


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many symbols each shares with the one before it.

    Ranks by 1, 2, 4 ... symbols are kept, as they also give the shared lengths.
    """
    n = len(symbols)
    ranks = [np.append(np.unique(symbols, return_inverse=True)[1] + 1, 0)]
    while ranks[-1].max() < n:
        last, width = ranks[-1], 1 << (len(ranks) - 1)
        behind = last[np.minimum(np.arange(n) + width, n)]
        ranks.append(np.append(np.unique(last[:n] * (n + 1) + behind, return_inverse=True)[1] + 1, 0))
    order = np.argsort(ranks[-1][:n])
    shared = np.zeros(n, np.int64)
    a, b = order[:-1], order[1:]
    for level in reversed(range(len(ranks))):
        rank = ranks[level]
        at, to = np.minimum(a + shared[1:], n), np.minimum(b + shared[1:], n)
        shared[1:] += (rank[at] == rank[to]) * (1 << level)
    return order, shared


def find_runs(symbols: np.ndarray, min_length: int, min_periods: int, min_shared: int) -> list[tuple[int, int, int]]:
    """Start, length and period of each run in ``symbols``, in order."""
    order, shared = sorted_suffixes(symbols)
    before = np.append(-1, symbols[:-1]).tolist()
    joints = np.flatnonzero(shared >= min_shared)
    joints = joints[np.argsort(-shared[joints], kind="stable")]
    # Intervals are known by their first and last suffix.
    places = {k: [p] for k, p in zip(range(len(order)), order.tolist())} if len(joints) else {}
    other = list(range(len(order)))
    periods: dict[tuple[int, int], int] = {}
    for joint, same in zip(joints.tolist(), shared[joints].tolist()):
        low, high = other[joint - 1], other[joint]
        small, large = places.pop(joint - 1), places.pop(joint)
        places.pop(low, None), places.pop(high, None)
        if len(small) > len(large):
            small, large = large, small
        for place in small:
            at = bisect(large, place)
            for near in large[max(0, at - 1) : at + 1]:
                period = abs(place - near)
                length = period + same
                if length >= min_length and length >= min_periods * period and before[place] != before[near]:
                    run = min(place, near), length
                    periods[run] = min(period, periods.get(run, period))
        if len(small) * 8 > len(large):
            large += small
            large.sort()
        else:
            for place in small:
                insort(large, place)
        places[low] = places[high] = large
        other[low], other[high] = high, low
    return sorted((start, length, period) for (start, length), period in periods.items())


def runs_of_words(words: BlockWords, min_length: int, min_periods: int) -> np.ndarray:
    """First word, length and period of each run, one row each; words are numbered through the block.

    Only words in repeated windows can be in a run, so all others are left out.
    """
    least = min(max(min_length - q, (min_periods - 1) * q) for q in range(1, min_length + 1))
    at, windows = words.windows(least)
    _, which, copies = np.unique(windows ^ mix(words.doc[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    kept = covered(at[copies[which] > 1], least, len(words.hashes))
    place = np.flatnonzero(kept)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    _, symbols = np.unique(words.hashes[place] ^ mix(words.doc[place].astype(np.uint64)), return_inverse=True)
    # A symbol of its own ends each stretch, so that nothing repeats across.
    cuts = np.flatnonzero((np.diff(place) > 1) | (np.diff(words.doc[place]) > 0)) + 1
    symbols = np.insert(symbols, cuts, len(symbols) + np.arange(len(cuts)))
    place = np.insert(place, cuts, -1)
    runs = np.array(find_runs(symbols, min_length, min_periods, least), np.int64).reshape(-1, 3)
    runs[:, 0] = place[runs[:, 0]]
    return runs


def collapse_runs(
    docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed_text`` to each document.

    Words stand between white space. ``runs`` lists the ``start`` (from 0), ``length`` and smallest
    ``period`` in words of every run with at least ``min_length`` words and ``min_periods``
    (2 or more) periods, by start, then period. ``collapsed_text`` has the words, joined by
    one space, but for those that some run holds after its first period. A NULL text counts
    as empty. Existing columns of the new names are replaced; all others and their rows stay.
    """
    if min_periods < 2:
        raise ValueError("a run has two periods or more")
    kept, schema = with_columns(
        docs, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed_text string"
    )
    if text not in kept.columns:
        raise ValueError(f"{text} would be replaced by a result")

    def collapse(rows):
        words = BlockWords(column_bytes(rows, text))
        found = runs_of_words(words, min_length, min_periods)
        steps = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(steps, found[:, 0] + found[:, 2], 1)
        np.add.at(steps, found[:, 0] + found[:, 1], -1)
        repeated = np.cumsum(steps[:-1]) > 0
        owner = words.doc[found[:, 0]]
        runs = [[] for _ in words.counts]
        for doc, start, length, period in zip(owner.tolist(), (found[:, 0] - words.first[owner]).tolist(), *found[:, 1:].T.tolist()):
            runs[doc].append({"start": start, "length": length, "period": period})
        for own in runs:
            own.sort(key=lambda r: (r["start"], r["period"]))
        texts = []
        for first, end in zip(words.first.tolist(), words.first[1:].tolist()):
            here = np.flatnonzero(~repeated[first:end]) + first
            spans = zip(words.starts[here].tolist(), words.ends[here].tolist())
            texts.append(b" ".join([words.raw[a:b] for a, b in spans]).decode())
        return {c: rows.column(c) for c in rows.schema.names} | {
            "n_words": words.counts,
            "runs": runs,
            "collapsed_text": texts,
        }

    return map_blocks(kept, collapse, schema, text, BLOCK_BYTES)
