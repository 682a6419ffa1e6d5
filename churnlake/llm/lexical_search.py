"""Ranked search for the documents whose words best match a query.

The index is built once and kept as a table: each row is a shard, with the postings of all
terms of some documents. A search first sums up document frequencies, then every shard
answers all queries, and the best of all shards are merged.

Scoring skips what can't reach the best so far (MaxScore): terms are taken from the most to the
least telling, and once all terms left can't lift a new document into the result, only those
found already go on. How much the terms left can add is bounded tighter than by the sum of
their maxima: for pairs of terms, the shard looks up which documents hold both, and keeps
the highest impact that the pair has in one document. Few documents have both terms at their best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from churnlake.llm.decontamination import LETTERS_AND_DIGITS
from churnlake.llm.texts import BlockWords, blocks, column_bytes

#: Results of a query.
BEST = 50
#: Text whose words are cut at a time, and postings of a shard.
BLOCK_BYTES, SHARD_POSTINGS = 1_000_000, 3_000_000
#: Text of the queries that are answered in one pass over the index.
QUERY_BYTES = 4_000_000
#: Tasks whose results for a query are merged together first.
MERGED_TASKS = 64


def build_index(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all documents: one row per shard.

    Terms are runs of letters and digits after A-Z are lower-cased; all characters beyond ASCII
    count as letters. A shard lists its documents with a term: their ``ids`` and ``lengths``
    (terms with repeats). ``terms`` are 64-bit hashes in order; those of term t lie between
    ``starts[t]`` and ``starts[t + 1]`` of ``places`` (document in the shard) and ``times`` (how often
    it has the term). Numbers are stored as bytes. Write the result, then search it as
    often as needed. Rows with a NULL id count in the statistics, but are never found.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    binary = ["lengths", "terms", "starts", "places", "times"]
    schema = T.StructType([T.StructField("ids", T.ArrayType(rows.schema["id"].dataType))] + [T.StructField(c, T.BinaryType()) for c in binary])

    def shard(parts):
        ids = pa.concat_arrays([p[0] for p in parts])
        lengths = np.concatenate([p[1] for p in parts])
        firsts = np.cumsum([0, *[len(p[1]) for p in parts]])
        terms, places, times = (np.concatenate([p[k] for p in parts]) for k in (2, 3, 4))
        places += np.repeat(firsts[:-1], [len(p[3]) for p in parts]).astype(np.int32)
        order = np.argsort(terms, kind="stable")
        distinct, starts = np.unique(terms[order], return_index=True)
        arrays = lengths, distinct, np.append(starts, len(terms)).astype(np.int32), places[order], times[order]
        offsets = pa.array([0, len(ids)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(offsets, ids), *[pa.array([a.tobytes()], pa.binary()) for a in arrays]],
            names=schema.names,
        )

    def run(batches):
        parts, size = [], 0
        for block in blocks(batches, "text", BLOCK_BYTES):
            words = BlockWords(column_bytes(block, "text"), LETTERS_AND_DIGITS)
            order = np.lexsort((words.doc, words.hashes))
            terms, owner = words.hashes[order], words.doc[order]
            heads = np.flatnonzero(np.r_[True, (np.diff(terms) != 0) | (np.diff(owner) != 0)]) if len(order) else order
            with_terms = words.counts > 0
            place = (np.cumsum(with_terms) - 1).astype(np.int32)
            times = np.diff(np.append(heads, len(order))).astype(np.int32)
            ids = block.column("id").filter(pa.array(with_terms))
            parts.append((ids, words.counts[with_terms].astype(np.int32), terms[heads], place[owner[heads]], times))
            size += len(heads)
            if size >= SHARD_POSTINGS:
                yield shard(parts)
                parts, size = [], 0
        if parts:
            yield shard(parts)

    return rows.mapInArrow(run, schema)


@dataclass
class Queries:
    """Some queries, ready to be sent to all tasks."""

    ids: list
    #: Distinct hashes of all terms, and how telling each is.
    terms: np.ndarray
    weights: np.ndarray | None = None
    #: Numbers of each query's terms; once weighted, from the most to the least telling.
    asked: list[np.ndarray] | None = None
    #: Documents with a term, and terms of all documents.
    documents: int = 0
    length: int = 0

    @classmethod
    def of(cls, rows: list[Row]) -> Queries:
        texts: dict[object, list[bytes]] = {}
        for id, text in rows:
            texts.setdefault(id, []).append((text or "").encode())
        words = BlockWords([b" ".join(t) for t in texts.values()], LETTERS_AND_DIGITS)
        terms, number = np.unique(words.hashes, return_inverse=True)
        asked = [np.unique(number[a:b]) for a, b in zip(words.first, words.first[1:])]
        return cls(list(texts), terms, asked=asked)

    def weigh(self, documents: int, length: int, frequencies: np.ndarray) -> None:
        self.documents, self.length = documents, length
        ratio = [(2 * documents + 2) / (2 * f + 1) for f in frequencies.tolist()]
        self.weights = np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)
        self.asked = [t[np.lexsort((t, -self.weights[t]))] for t in self.asked]

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the queries' terms a shard has, and where."""
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        have = np.flatnonzero(terms[at] == self.terms) if len(terms) else np.zeros(0, np.int64)
        return have, at[have]


def numbers(batch: pa.RecordBatch, name: str, row: int, kind) -> np.ndarray:
    return np.frombuffer(batch.column(name)[row].as_py(), kind)


def pairs_of(terms: np.ndarray) -> np.ndarray:
    """A query's terms in pairs of neighbours, from the least telling on; an odd one stays alone."""
    return terms[len(terms) % 2 :].reshape(-1, 2)


class Shard:
    """The postings of the queries' terms in one shard, as impacts, with the maxima of terms and of pairs."""

    def __init__(self, batch: pa.RecordBatch, row: int, queries: Queries):
        self.size = len(batch.column("ids")[row])
        lengths = numbers(batch, "lengths", row, np.int32).astype(np.int64)
        starts = numbers(batch, "starts", row, np.int32)
        have, at = queries.find(numbers(batch, "terms", row, np.uint64))
        places, times = numbers(batch, "places", row, np.int32), numbers(batch, "times", row, np.int32)
        norm = 20 * (50 + 50 * lengths * queries.documents // max(1, queries.length))
        self.postings: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(queries.terms)
        self.most = np.zeros(len(queries.terms), np.int64)
        for term, low, high in zip(have.tolist(), starts[at].tolist(), starts[at + 1].tolist()):
            own, often = places[low:high], times[low:high].astype(np.int64)
            impact = queries.weights[term] * (1_000_000_000 * often // (1000 * often + norm[own]))
            self.postings[term] = own, impact
            self.most[term] = impact.max()
        self.pairs = self._join({tuple(p) for asked in queries.asked for p in pairs_of(asked).tolist()})

    def _join(self, pairs: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """The highest impact that each pair of terms has in one document, be it with both or one of them."""
        out, last, dense = {}, None, np.zeros(self.size, np.int64)
        for a, b in sorted(pairs):
            out[a, b] = int(max(self.most[a], self.most[b]))
            if self.postings[a] is None or self.postings[b] is None:
                continue
            if a != last:
                if last is not None:
                    dense[self.postings[last][0]] = 0
                dense[self.postings[a][0]], last = self.postings[a][1], a
            places, impact = self.postings[b]
            out[a, b] = max(out[a, b], int((dense[places] + impact).max()))
        return out

    def bounds(self, terms: np.ndarray) -> list[int]:
        """The most that the terms from each place on can add to one document."""
        out, odd = [0], len(terms) % 2
        for a, b in pairs_of(terms)[::-1].tolist():
            out += [out[-1] + int(self.most[b]), out[-1] + self.pairs[a, b]]
        return [*([out[-1] + int(self.most[terms[0]])] if odd else []), *out[::-1]]

    def search(self, terms: np.ndarray, floor: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that may be among the ``best``, if those need ``floor``."""
        floor = max(floor, 1)
        bounds = self.bounds(terms)
        scores = np.zeros(self.size, np.int64)
        found = None
        for k, term in enumerate(terms.tolist()):
            if found is None and k:
                # A score so far is a lower bound: the best of them raise what is needed.
                if self.size > best and bounds[k] < int(scores.max()):
                    floor = max(floor, int(np.partition(scores, -best)[-best]))
                if bounds[k] < floor:
                    found = np.flatnonzero(scores + bounds[k] >= floor)
            elif found is not None:
                found = found[scores[found] + bounds[k] >= floor]
            if found is not None and not len(found):
                break
            if self.postings[term] is None:
                continue
            places, impact = self.postings[term]
            if found is None or len(found) * 8 > len(places):
                scores[places] += impact
            else:
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                scores[found] += np.where(places[at] == found, impact[at], 0)
        found = np.flatnonzero(scores) if found is None else found
        found = found[scores[found] >= floor]
        return found, scores[found]


def query_blocks(queries: DataFrame, id: str, text: str) -> Iterator[Queries]:
    """The queries in blocks of bounded text, each small enough to be sent to every task."""
    rows = queries.select(F.col(id).alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // QUERY_BYTES))
    for k in range(n):
        yield Queries.of(rows.where(F.pmod(F.xxhash64("id"), F.lit(n)) == k).collect())


def weigh(index: DataFrame, queries: Queries) -> None:
    """Look up in how many documents each term of the queries occurs."""

    def count(batches):
        documents, length, frequencies = 0, 0, np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = numbers(batch, "lengths", row, np.int32)
                documents, length = documents + len(lengths), length + int(lengths.sum(dtype=np.int64))
                have, at = queries.find(numbers(batch, "terms", row, np.uint64))
                frequencies[have] += np.diff(numbers(batch, "starts", row, np.int32))[at]
        some = np.flatnonzero(frequencies)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *some.tolist()], pa.int64()), pa.array([documents, length, *frequencies[some].tolist()], pa.int64())],
            names=["term", "n"],
        )

    counted = index.select("lengths", "terms", "starts").mapInArrow(count, "term bigint, n bigint")
    totals = dict(map(tuple, counted.groupBy("term").agg(F.sum("n")).collect()))
    frequencies = np.array([totals.get(k, 0) for k in range(len(queries.terms))], np.int64)
    queries.weigh(totals.get(-2, 0), totals.get(-1, 0), frequencies)


def search_index(
    index: DataFrame, queries: DataFrame, best: int = BEST, id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``best`` documents for each query: ``id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A rare term counts more than a frequent one, further occurrences of a term in one
    document add less and less, and long documents need more of them. Equal scores are ranked
    by document id. Queries that share an id are one, with the terms of all. A query with
    no match has no rows; NULL texts and texts without terms match nothing.
    ``index`` comes from ``build_index``; it is read twice for each ``QUERY_BYTES`` of queries.
    """
    kind = index.schema["ids"].dataType.elementType
    schema = T.StructType(
        [
            T.StructField(id, queries.schema[id].dataType),
            T.StructField("doc_id", kind),
            T.StructField("score", T.LongType()),
        ]
    )
    arrow = to_arrow_schema(schema)
    context = index.sparkSession.sparkContext
    parts = []
    for block in query_blocks(queries, id, text):
        weigh(index, block)
        sent = context.broadcast(block)

        def answer(batches, sent=sent):
            asked = sent.value.asked
            kept: list[tuple[pa.Array, np.ndarray] | None] = [None] * len(asked)
            for batch in batches:
                for row in range(batch.num_rows):
                    ids = batch.column("ids")[row].values
                    shard = Shard(batch, row, sent.value)
                    for q, terms in enumerate(asked):
                        last = kept[q]
                        floor = int(last[1][-1]) if last and len(last[1]) == best else 1
                        found, scores = shard.search(terms, floor, best)
                        if not len(found):
                            continue
                        new = ids.take(pa.array(found))
                        if last:
                            new, scores = pa.concat_arrays([last[0], new]), np.concatenate([last[1], scores])
                        order = pa.table({"s": scores, "i": new}).filter(new.is_valid())
                        order = order.sort_by([("s", "descending"), ("i", "ascending")]).slice(0, best).combine_chunks()
                        if order.num_rows:
                            kept[q] = order.column("i").chunk(0), order.column("s").to_numpy()
            for q, found in enumerate(kept):
                if found:
                    name = pa.array([sent.value.ids[q]] * len(found[0]), arrow.types[0])
                    yield pa.RecordBatch.from_arrays([name, found[0], pa.array(found[1])], schema=arrow)

        parts.append(index.mapInArrow(answer, schema))
    found = reduce(DataFrame.unionAll, parts)
    order = [F.desc("score"), F.asc("doc_id")]
    # First among some tasks, then among all: no task gets the results of all shards for a query.
    some = Window.partitionBy(id, "\x01part").orderBy(*order)
    found = found.withColumn("\x01part", F.spark_partition_id() % MERGED_TASKS)
    found = found.withColumn("\x01rank", F.row_number().over(some)).where(F.col("\x01rank") <= best)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(id).orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select(id, "rank", "doc_id", "score")
