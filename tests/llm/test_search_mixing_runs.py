"""Search, mixing and run detection against plain versions, on the tables and on odd rows made up here."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.llm import lexical_search, mixing, periodic_runs
from churnlake.llm.decontamination import LETTERS_AND_DIGITS
from tests.llm.test_exact_results import SCHEMA, WORD, docs, odd_rows, texts_of


def terms_of(text):
    return (text or "").encode().translate(LETTERS_AND_DIGITS).split()


def ranked(rows, queries, best):
    """The best documents for each query, by scoring all of them."""
    terms = [(doc, collections.Counter(terms_of(text))) for doc, text in rows]
    n = sum(1 for _, t in terms if t)
    length = sum(t.total() for _, t in terms)
    having = collections.Counter(x for _, t in terms for x in t)
    asked = collections.defaultdict(set)
    for item, text in queries:
        asked[item] |= set(terms_of(text))
    out = []
    for item, words in asked.items():
        weights = {x: math.floor(1000 * math.log((2 * n + 2) / (2 * having[x] + 1))) for x in words}
        scores = []
        for doc, t in terms:
            norm = 50 + 50 * t.total() * n // max(length, 1)
            score = sum(w * (10**9 * t[x] // (1000 * t[x] + 20 * norm)) for x, w in weights.items() if x in t)
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def queries_for(docs):
    """Made-up queries: passages of the documents, NULL, blank and unknown words, and two texts of one id."""
    texts = [t for t in texts_of(docs).values() if t.strip()]
    passages = [(k, " ".join(t.split()[k : k + 12])) for k, t in enumerate(texts[:25])]
    return [*passages, (90, None), (91, " ,;"), (92, "zzzunknown"), (93, "w1 W2"), (93, "w3 the"), (None, "w5 of and the w1")]


@pytest.mark.parametrize("best", [3, 50])
def test_search_finds_the_best_documents(spark, docs, best, monkeypatch, tmp_path):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 20_000)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 1_000)
    queries = queries_for(docs)
    lexical_search.build_index(docs).write.parquet(str(tmp_path / "index"))
    found = lexical_search.search_index(
        spark.read.parquet(str(tmp_path / "index")), spark.createDataFrame(queries, "item_id int, text string"), best
    )
    assert sorted(map(tuple, found.collect()), key=str) == ranked(texts_of(docs).items(), queries, best)


def test_pairs_of_terms_bound_scores_tighter():
    """No document scores above the bounds, and pairs that never meet lower them."""
    terms = np.arange(5)
    shard = lexical_search.Shard.__new__(lexical_search.Shard)
    shard.size = 4
    shard.postings = [(np.array([k % 4]), np.array([10 + k])) for k in range(5)]
    shard.most = np.array([10, 11, 12, 13, 14])
    shard.pairs = shard._join({(1, 2), (3, 4)})
    assert shard.pairs == {(1, 2): 12, (3, 4): 14}
    assert shard.bounds(terms) == [36, 26, 26, 14, 14, 0]


def test_targets_are_reached(spark, docs):
    weights = docs.select("source").distinct().withColumn("weight", F.when(F.col("source").isNull(), 5).otherwise(F.length("source")))
    drawn = mixing.draw_mix(docs, weights, 1.5, 2, block_words=2_000, shard_words=30_000)
    rows = drawn.select("doc_id", "source", "size", "source_size", "target", "draws").collect()
    texts = texts_of(docs)
    assert {r.doc_id: r["size"] for r in rows} == {doc: len(WORD.findall(t)) for doc, t in texts.items()}
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    total = sum(r["size"] for r in rows)
    # The plain way to share out: take full sources out until none is above its limit.
    weight = {r.source: r.weight for r in weights.collect()}
    size = {s: sum(r["size"] for r in own) for s, own in by_source.items()}
    full, left = set(), 1.5 * total
    while True:
        open_weight = sum(weight[s] for s in size if s not in full and size[s])
        above = {s for s in size if s not in full and size[s] and left / open_weight * weight[s] > 2 * size[s]}
        if not above:
            break
        full |= above
        left -= sum(2 * size[s] for s in above)
    for source, own in by_source.items():
        target = 0 if not size[source] else 2 * size[source] if source in full else left / open_weight * weight[source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == size[source]
        assert abs(sum(d.words for r in own for d in r.draws) - target) <= 0.5
        cut = [d for r in own for d in r.draws if d.words < r["size"]]
        assert len(cut) <= 1
        assert all(len(r.draws) <= 2 and all(0 < d.words <= r["size"] for d in r.draws) for r in own)
    again = mixing.draw_mix(docs.repartition(5), weights, 1.5, 2, block_words=2_000, shard_words=30_000)
    assert {r.doc_id: r.draws for r in again.collect()} == {r.doc_id: r.draws for r in rows}


def test_shards_hold_a_fair_draw():
    """Every block goes to one shard, shards are even, and each has about its share of every source."""
    blocks = np.array([4_000, 1_000, 0, 37])
    parts = [p for first in (0, 256) for p in mixing.shard_quotas(np.arange(4), blocks, 300, first, seed=3)]
    assert [p[0] for p in parts] == sorted(range(300), key=[p[0] for p in parts].index) and len(parts) == 300
    seen = [np.zeros(b, int) for b in blocks]
    for _, numbers, first, count in parts:
        assert count.sum() in (16, 17)
        for n, a, c in zip(numbers, first, count):
            seen[n][a : a + c] += 1
    assert all((s == 1).all() for s in seen)
    large = np.array([dict(zip(p[1].tolist(), p[3].tolist())).get(0, 0) for p in parts])
    assert abs(large.mean() - 13.24) < 0.2 and 1.0 < large.std() < 2.5


def test_mixed_corpus_has_the_drawn_words(spark):
    rows = spark.createDataFrame(odd_rows(), SCHEMA)
    weights = spark.createDataFrame([("s", 1.0), (None, 3.0)], "source string, weight double")
    options = {"block_words": 500, "shard_words": 20_000}
    mixed = mixing.mix_sources(rows, weights, **options)
    assert mixed.columns == [*rows.columns, "shard", "copy", "words"]
    texts, got = texts_of(rows), mixed.collect()
    want = {(r.doc_id, d.shard, d.copy): d.words for r in mixing.draw_mix(rows, weights, **options).collect() for d in r.draws}
    assert {(r.doc_id, r.shard, r["copy"]): r.words for r in got} == want
    for r in got:
        assert len(WORD.findall(r.text)) == r.words and texts[r.doc_id].startswith(r.text)


def plain_runs(words, min_length, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(min_length, min_periods * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_rows():
    """Made-up texts of few words, so that runs overlap, nest and touch."""
    draw = random.Random(8)
    texts = [" ".join(draw.choices("ab", k=draw.randint(0, 80))) for _ in range(300)]
    for _ in range(200):
        part = draw.choices("abc", k=draw.randint(1, 9))
        texts.append("  ".join([*draw.choices("abc", k=3), *(part * 9)[: draw.randint(1, 70)], *draw.choices("abc", k=9)]))
    return [(k, t, None, None, "x", "y", "z") for k, t in enumerate([*texts, "a " * 20_000, "a b\n" * 9_000 + "a"])]


@pytest.mark.parametrize("min_length, min_periods", [(6, 4), (2, 2), (9, 3)])
def test_all_runs_are_found(spark, min_length, min_periods):
    rows = spark.createDataFrame(repetitive_rows(), SCHEMA)
    texts = texts_of(rows)
    for r in periodic_runs.collapse_runs(rows, min_length=min_length, min_periods=min_periods).collect():
        words = texts[r.doc_id].split()
        if len(words) > 1_000:
            assert [tuple(x) for x in r.runs] == [(0, len(words), len(set(words)))]
            continue
        assert [tuple(x) for x in r.runs] == plain_runs(words, min_length, min_periods)
        gone = {k for start, length, period in r.runs for k in range(start + period, start + length)}
        assert r.collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_texts_keep_their_words_without_runs(docs):
    texts = texts_of(docs)
    for r in periodic_runs.collapse_runs(docs).collect():
        words = WORD.findall(texts[r.doc_id])
        assert r.n_words == len(words)
        if not r.runs:
            assert r.collapsed_text == " ".join(words)
