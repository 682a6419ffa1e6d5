"""Removing word sequences that an earlier document already has.

Documents are dealt into blocks, the places of possible repeats into shards. Every
window of words is filed under the least hash among its runs of four words; equal
windows get the same file number wherever they stand. Stretches whose number
occurs in several documents go to the shard of that number. The shard builds an
FM-index over its stretches and streams them against it: backward search gives the
length of the longest repeated run at each place. Where that reaches a window, the
range of suffixes holds the smallest document, and the window's hash leads the answer
back to its places in the block.

Within a block equal stretches are sent once, so a passage that a third of all
documents share reaches its shard once per block. Where many different stretches
have one anchor, as around a common phrase, each of their windows is filed by its own
hash instead, so that they spread over all shards and equal ones still meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.fm_index import FMIndex
from churnlake.llm.texts import BlockWords, column_bytes, covered, mix, window_hashes

WINDOW = 13
ANCHOR = 4
BLOCK_BYTES = 8_000_000
#: Stretches with one anchor, over all documents, that may share a shard.
HOT_STRETCHES = 20_000
#: Bytes of a word's hash that stand for it in a shard.
SYMBOL_BYTES = 5
#: Windows of a stretch that are streamed one after the other.
PIECE = 16


class Stretches:
    """The windows of a block of texts and the stretches that share an anchor."""

    def __init__(self, texts: list[bytes | None], window: int):
        self.words = BlockWords(texts)
        self.symbols = self.words.hashes & np.uint64((1 << 8 * SYMBOL_BYTES) - 1)
        self.windows = window_hashes(self.symbols, window)
        inside = self.words.doc[: len(self.windows)] == self.words.doc[window - 1 :]
        self.at = np.flatnonzero(inside)

    def file(self, window: int) -> None:
        """Name the anchor of each window; stretches are windows in a row with the same one."""
        runs = window_hashes(self.symbols, min(ANCHOR, window))
        anchor = runs[: len(self.windows)].copy()
        for k in range(1, len(runs) - len(self.windows) + 1):
            np.minimum(anchor, runs[k : k + len(anchor)], out=anchor)
        anchor = anchor[self.at]
        doc = self.words.doc[self.at]
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])][: len(anchor)]
        first = np.flatnonzero(new)
        self.anchor, self.doc, self.start = anchor[first], doc[first], self.at[first]
        self.count = np.diff(np.append(first, len(anchor)))

    def keep(self, kept: np.ndarray) -> None:
        self.anchor, self.doc, self.start, self.count = (x[kept] for x in (self.anchor, self.doc, self.start, self.count))

    def split(self, hot: np.ndarray) -> None:
        """Cut stretches with an anchor in ``hot`` into single windows, each filed under its own hash."""
        single = np.isin(self.anchor, hot)
        pieces = np.where(single, self.count, 1)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.keep(np.repeat(np.arange(len(pieces)), pieces))
        single = np.repeat(single, pieces)
        self.start = self.start + step
        self.count = np.where(single, 1, self.count)
        self.anchor[single] = self.windows[self.start[single]]


def shard_of(anchor: np.ndarray, shards: int) -> np.ndarray:
    return (mix(anchor) % np.uint64(shards)).astype(np.int64)


def by_shard(shard: np.ndarray):
    """Each shard number with the positions that belong to it."""
    order = np.argsort(shard, kind="stable")
    heads = np.flatnonzero(np.diff(shard[order], prepend=-1))
    return zip(shard[order][heads].tolist(), np.split(order, heads[1:])) if len(order) else ()


def pack(values: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8")[:, 0]


def longs(values: np.ndarray) -> bytes:
    return values.astype("<i8").tobytes()


def smallest_owners(symbols: np.ndarray, sizes: np.ndarray, owner: np.ndarray, shared: np.ndarray, window: int):
    """Place, stretch and smallest owner of every window that several documents may have.

    Those are the windows that occur twice in the stretches, and all windows of stretches
    that are ``shared``, which stand for several documents. The stretches are streamed
    against an FM-index over all of them, which gives the length of the longest repeated
    run that ends at a place. From ``window`` words on, the run's suffixes tell who has
    it. A shorter run rules out every window that holds the run and the word before it,
    so the stream goes on behind that word.
    """
    ends = np.cumsum(sizes)
    _, numbers = np.unique(symbols, return_inverse=True)
    # 1 separates stretches.
    index = FMIndex(np.insert(numbers + 2, ends[:-1], 1), depth=window)
    owners = np.append(np.repeat(owner, sizes + 1)[index.order], 0)
    # Long stretches are streamed in several pieces at once.
    windows = sizes - window + 1
    pieces = -(-windows // PIECE)
    of = np.repeat(np.arange(len(sizes)), pieces)
    step = PIECE * (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    at = (ends - sizes)[of] + step
    stop = at + np.minimum(windows[of] - step, PIECE)
    found = [(at[:0], of[:0], owner[:0])]
    while len(at):
        lengths, low, high = index.longest_matches(numbers + 2, at + window, window, np.where(shared[of], 0, 1))
        full = lengths == window
        # Equal runs have one range, and different ones don't overlap.
        low, one, same = np.unique(low[full], return_index=True, return_inverse=True)
        if len(low):
            ranges = np.stack([low, high[full][one]], axis=1).ravel()
            found.append((at[full], of[full], np.minimum.reduceat(owners, ranges)[::2][same]))
        at = at + np.maximum(window - lengths, 1)
        left = at < stop
        at, of, stop = at[left], of[left], stop[left]
    return tuple(np.concatenate(parts) for parts in zip(*found))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    Words are runs without ASCII white space. A word goes if a run of ``window``
    words around it also starts in a document with a smaller id; runs are judged on
    the texts as given. ``kept_text`` joins the other words by single spaces. A NULL
    text has no words. ``id`` is a unique integer; rows where it is NULL are left out.
    """
    rows = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, most_stretches = 1 + size // BLOCK_BYTES, HOT_STRETCHES
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    def stretches(block: pa.Table) -> tuple[Stretches, np.ndarray]:
        return Stretches(column_bytes(block, "text"), window), block["id"].to_numpy()

    def file_anchors(block: pa.Table) -> pa.Table:
        s, _ = stretches(block)
        s.file(window)
        anchors, n = np.unique(s.anchor, return_counts=True)
        out = [(k, longs(anchors[at].view(np.int64)), longs(n[at])) for k, at in by_shard(shard_of(anchors, parts))]
        return pa.table(
            {
                "shard": pa.array([k for k, _, _ in out], pa.int32()),
                "block": pa.array([block["block"][0].as_py()] * len(out), pa.int32()),
                "anchors": pa.array([a for _, a, _ in out], pa.binary()),
                "stretches": pa.array([n for _, _, n in out], pa.binary()),
            }
        )

    def common_anchors(shard: pa.Table) -> pa.Table:
        own = [np.frombuffer(a, "<i8") for a in shard["anchors"].to_pylist()]
        anchors, same, n = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        stretches = np.bincount(same, np.frombuffer(b"".join(shard["stretches"].to_pylist()), "<i8"), len(anchors))
        common, hot = anchors[n > 1], anchors[(n > 1) & (stretches > most_stretches)]
        found = {name: [longs(a[np.isin(a, some, assume_unique=True)]) for a in own] for name, some in (("anchors", common), ("hot", hot))}
        return pa.table({"block": shard["block"], **{name: pa.array(a, pa.binary()) for name, a in found.items()}})

    def send_stretches(block: pa.Table, common: pa.Table) -> pa.Table:
        out = {"shard": [], "block": [], "symbols": [], "sizes": [], "least": [], "most": []}
        if block.num_rows:
            s, ids = stretches(block)
            s.file(window)
            elsewhere = np.concatenate([np.zeros(0, "<i8"), *[np.frombuffer(a, "<i8") for a in common["anchors"].to_pylist()]])
            _, which = np.unique(s.anchor, return_inverse=True)
            owners = np.unique(np.stack([which, s.doc]), axis=1)[0]
            kept = (np.bincount(owners)[which] > 1) | np.isin(s.anchor.view(np.int64), elsewhere) if len(which) else which > 0
            s.keep(kept)
            s.split(np.frombuffer(b"".join(common["hot"].to_pylist()), "<u8"))
            anchor, doc, start, count = s.anchor, s.doc, s.start, s.count
            # Equal stretches go once, with the least and greatest id that have them.
            offset = np.cumsum(count) - count
            place = np.arange(count.sum()) - np.repeat(offset, count)
            each = mix(s.windows[np.repeat(start, count) + place] + place.astype(np.uint64))
            content = np.add.reduceat(each, offset) if len(count) else each
            _, one, same = np.unique(content, return_index=True, return_inverse=True)
            least, most = np.full(len(one), np.iinfo(np.int64).max), np.full(len(one), np.iinfo(np.int64).min)
            np.minimum.at(least, same, ids[doc])
            np.maximum.at(most, same, ids[doc])
            size = count[one] + window - 1
            for shard, at in by_shard(shard_of(anchor[one], parts)):
                n = size[at]
                words = np.repeat(start[one][at], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                out["shard"].append(shard)
                out["block"].append(block["block"][0].as_py())
                out["symbols"].append(pack(s.symbols[words], SYMBOL_BYTES))
                for name, values in (("sizes", n), ("least", least[at]), ("most", most[at])):
                    out[name].append(longs(values))
        return pa.table([pa.array(v, pa.int32() if k in ("shard", "block") else pa.binary()) for k, v in out.items()], list(out))

    def search_shard(shard: pa.Table) -> pa.Table:
        def joined(name):
            return np.concatenate([np.frombuffer(x, "<i8") for x in shard[name].to_pylist()])

        sizes = [len(x) // 8 for x in shard["sizes"].to_pylist()]
        symbols = np.concatenate([unpack(x, SYMBOL_BYTES) for x in shard["symbols"].to_pylist()])
        most, least = joined("most"), joined("least")
        at, of, least = smallest_owners(symbols, joined("sizes"), least, least < most, window)
        repeated = np.flatnonzero(least < most[of])
        repeated = repeated[np.argsort(of[repeated], kind="stable")]
        hashes, least = window_hashes(symbols, window)[at[repeated]], least[repeated]
        block = np.repeat(np.arange(len(sizes)), sizes)[of[repeated]]
        ends = np.searchsorted(block, np.arange(1, len(sizes)))
        return pa.table(
            {
                "block": shard["block"],
                "windows": pa.array([longs(x.view(np.int64)) for x in np.split(hashes, ends)], pa.binary()),
                "least": pa.array([longs(x) for x in np.split(least, ends)], pa.binary()),
            }
        )

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        s, ids = stretches(block)
        windows, least = (
            np.concatenate([np.zeros(0, "<i8"), *[np.frombuffer(x, "<i8") for x in answers[name].to_pylist()]])
            for name in ("windows", "least")
        )
        order = np.argsort(windows.view("<u8"), kind="stable")
        windows, least = np.append(windows.view("<u8")[order], np.uint64(0)), np.append(least[order], np.iinfo(np.int64).max)
        # Most windows have no answer: a table over some of their bits tells so at once.
        few = np.uint64(0xFFFFF)
        maybe = np.zeros(int(few) + 1, bool)
        maybe[windows[:-1] & few] = True
        at = s.at[maybe[s.windows[s.at] & few]]
        found = np.searchsorted(windows[:-1], s.windows[at])
        earlier = (windows[found] == s.windows[at]) & (least[found] < ids[s.words.doc[at]])
        gone = covered(at[earlier], window, len(s.words.hashes))
        n_removed = np.bincount(s.words.doc[gone], minlength=len(ids))
        texts = [(t or b"").split() for t in column_bytes(block, "text")]
        for k in np.flatnonzero(n_removed).tolist():
            own = gone[s.words.first[k] : s.words.first[k + 1]].tolist()
            texts[k] = [word for word, out in zip(texts[k], own) if not out]
        texts = [b" ".join(words).decode() for words in texts]
        return pa.table(
            {"id": ids, "n_words": s.words.counts, "n_removed": n_removed, "kept_text": texts}
        )

    blocks = rows.groupBy("block")
    filed = blocks.applyInArrow(file_anchors, "shard int, block int, anchors binary, stretches binary")
    common = filed.groupBy("shard").applyInArrow(common_anchors, "block int, anchors binary, hot binary")
    sent = blocks.cogroup(common.groupBy("block")).applyInArrow(
        send_stretches, "shard int, block int, symbols binary, sizes binary, least binary, most binary"
    )
    answers = sent.groupBy("shard").applyInArrow(search_shard, "block int, windows binary, least binary")
    out = blocks.cogroup(answers.groupBy("block")).applyInArrow(
        cut, "id bigint, n_words bigint, n_removed bigint, kept_text string"
    )
    return out.withColumnRenamed("id", id)

