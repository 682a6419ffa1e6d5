"""Finding and removing benchmark passages in training documents.

The words of a block of documents form a shard with its own FM-index. All phrases
of the benchmark are searched in it backwards, occurrences are located through
sampled suffix positions, and overlapping ones merge into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from churnlake.llm.fm_index import FMIndex
from churnlake.llm.texts import BlockWords, column, column_bytes, map_blocks, with_columns

PHRASE_WORDS = 10
#: Benchmark text that is searched in one pass over the documents.
BENCHMARK_BYTES = 16_000_000
#: Lower-cases A-Z; every other ASCII character that isn't a letter or digit becomes a space.
LETTERS_AND_DIGITS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Phrases:
    """The distinct phrases of some benchmark items, as numbers of words."""

    def __init__(self, items: list[Row], width: int):
        words = BlockWords([(t or "").encode() for _, t in items], LETTERS_AND_DIGITS)
        self.ids = [i for i, _ in items]
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        lengths = np.minimum(words.counts, width)
        phrases: dict[bytes, set[int]] = {}
        for item, (first, count, length) in enumerate(zip(words.first.tolist(), words.counts.tolist(), lengths.tolist())):
            for at in range(first, first + count - length + 1 if length else first):
                phrases.setdefault(symbols[at : at + length].tobytes(), set()).add(item)
        parts = [np.frombuffer(p, symbols.dtype) for p in phrases]
        # 1 stands for all words that the benchmark lacks.
        self.symbols = np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64) + 2
        self.lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.ends = np.cumsum(self.lengths)
        self.owners = np.array([i for owners in phrases.values() for i in sorted(owners)], np.int64)
        self.owned = np.cumsum([0, *map(len, phrases.values())])

    def find(self, words: BlockWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and phrase number of each occurrence in a shard.

        Only runs of benchmark words that are long enough for a phrase enter the index.
        """
        none = np.zeros(0, np.int64)
        if not len(self.lengths) or not len(words.hashes):
            return none, none, none
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        begins = known & np.r_[True, ~known[:-1] | (words.doc[1:] != words.doc[:-1])]
        run = np.cumsum(begins)[known] - 1
        kept = (np.bincount(run) >= self.lengths.min())[run] if len(run) else run
        place = np.flatnonzero(known)[kept]
        if not len(place):
            return none, none, none
        # One foreign word after each run keeps phrases from crossing runs.
        cuts = np.flatnonzero(np.diff(run[kept])) + 1
        index = FMIndex(np.insert(at[place] + 2, cuts, 1), top=len(self.vocabulary) + 1)
        place = np.insert(place, cuts, -1)
        low, high = index.search(self.symbols, self.ends, self.lengths)
        found = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(found)), found)
        rows = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + low[phrase]
        return place[index.locate(rows)], self.lengths[phrase], phrase


def benchmark_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[Row]]:
    """The items in blocks of bounded size, each small enough to be sent to every task; one block at least."""
    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // BENCHMARK_BYTES))
    for k in range(n):
        yield rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    width: int = PHRASE_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to each document.

    Words are runs of letters and digits after A-Z are lower-cased; all characters
    beyond ASCII count as letters. A phrase is ``width`` consecutive words of an
    item; an item with fewer words is one phrase, an item without words none.
    ``hit_spans`` lists the start and end word of each stretch covered by phrases,
    ``hit_items`` the ids with a phrase in the document, NULL ids left out.
    A NULL text has no words. A benchmark larger than ``BENCHMARK_BYTES`` takes
    several passes, one after the other in the same task. Existing columns of the
    three new names are replaced.
    """
    kind = benchmark.schema[item].dataType.simpleString()
    kept, schema = with_columns(
        docs, f"n_words bigint, hit_spans array<struct<start:int,end:int>>, hit_items array<{kind}>"
    )
    new = schema.names[-3:]
    out = kept.select(
        "*", F.lit(0).cast("bigint").alias(new[0]), *[F.array().cast(schema[c].dataType).alias(c) for c in new[1:]]
    )
    for block in benchmark_blocks(benchmark, item, item_text):
        phrases = out.sparkSession.sparkContext.broadcast(Phrases(block, width))

        def search(rows, phrases=phrases):
            words = BlockWords(column_bytes(rows, text), LETTERS_AND_DIGITS)
            start, length, phrase = phrases.value.find(words)
            steps = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(steps, start, 1)
            np.add.at(steps, start + length, -1)
            hit = np.cumsum(steps[:-1]) > 0
            owned = phrases.value.owned
            n = owned[phrase + 1] - owned[phrase]
            owner = phrases.value.owners[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(owned[phrase], n)]
            pairs = np.unique(np.stack([np.repeat(words.doc[start], n), owner]), axis=1)
            spans, items = column(rows, "hit_spans"), [set(x) for x in column(rows, "hit_items")]
            for doc, i in pairs.T.tolist():
                if phrases.value.ids[i] is not None:
                    items[doc].add(phrases.value.ids[i])
            for doc in np.unique(words.doc[hit]).tolist():
                own = hit[words.first[doc] : words.first[doc + 1]].copy()
                for span in spans[doc]:
                    own[span["start"] : span["end"]] = True
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                spans[doc] = [{"start": a, "end": b} for a, b in zip(edges[0::2], edges[1::2])]
            return {name: rows.column(name) for name in rows.schema.names} | {
                "n_words": words.counts,
                "hit_spans": spans,
                "hit_items": [sorted(x) for x in items],
            }

        out = map_blocks(out, search, schema, text)
    return out


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents with benchmark passages cut out of their texts.

    A cut reaches from the first to the last word of a hit span. Documents without
    hits stay exactly as they are, NULL texts too.
    """
    others = [c for c in docs.columns if c != text]
    rows = docs.select(F.col(text).alias("text"), F.struct(*others).alias("others"))
    found = find_benchmark(rows, benchmark, **options)

    def cut(rows):
        texts, spans = column_bytes(rows, "text"), column(rows, "hit_spans")
        hit = [k for k, s in enumerate(spans) if s]
        words = BlockWords([texts[k] for k in hit], LETTERS_AND_DIGITS)
        for n, k in enumerate(hit):
            first, offset, at, kept = words.first[n], words.offsets[n], 0, []
            for span in spans[k]:
                kept.append(texts[k][at : words.starts[first + span["start"]] - offset])
                at = words.ends[first + span["end"] - 1] - offset
            texts[k] = b"".join([*kept, texts[k][at:]])
        own = {name: rows.column("others").field(name) for name in others}
        return own | {text: [t if t is None else t.decode() for t in texts]}

    return map_blocks(found, cut, docs.schema)
