"""Corpus operators against brute-force versions, on the tables and on odd rows made up here."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnlake.llm import (
    bpe,
    decontamination,
    jobs,
    line_dedup,
    quality_rules,
    secrets,
    simhash,
    substring_dedup,
    token_counts,
)
from churnlake.llm.fm_index import FMIndex
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, simhash string, n_words string, block string"


def odd_rows():
    """Made-up documents: NULLs, blanks, ties, copies, marks, letters of many scripts, and one long text."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(40)] + ["A#", "|", "naïve", "日本", "x y", "é"]
    long = " ".join(draw.choices(words, k=30_000))
    texts = [None, "", " \n\t ", "one", "one", "one two", long[:900], long[:900] + " more", long, long[300:1200] + "\n" + long[300:1200]]
    texts += ["\n".join(" ".join(draw.choices(words[:6], k=draw.randint(1, 12))) for _ in range(6)) for _ in range(40)]
    texts += [texts[-1], texts[-2] + "  <|endoftext|>  it's", "z" * 20_000, "12345 !!! ???", "same same " * 50]
    return [(k * 7 % 101, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else "s", "x", "y", "z") for k, t in enumerate(texts)]


@pytest.fixture(scope="module", params=["tables", "odd tables", "odd rows", "no rows"])
def docs(request, spark):
    if request.param == "tables":
        return spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    if request.param == "odd tables":
        return spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet"))
    return spark.createDataFrame(odd_rows() if request.param == "odd rows" else [], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_repeats_are_removed(docs):
    texts = texts_of(docs)
    first, want = {}, {}
    for doc in sorted(texts):
        words = WORD.findall(texts[doc])
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), doc) < doc:
                gone[at : at + 13] = [True] * 13
        want[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want


def test_repeats_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 60_000)
    test_repeats_are_removed(spark.createDataFrame(odd_rows(), SCHEMA))


def test_repeats_around_common_phrases(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT_STRETCHES", 1)
    test_repeats_across_many_blocks(spark, monkeypatch)


def test_matching_statistics_equal_a_count_of_every_run():
    draw = np.random.default_rng(7)
    text = np.concatenate([draw.integers(1, 4, 300), np.full(40, 2), draw.integers(1, 9, 60)])
    most, ends = 6, np.arange(6, 401)
    own = draw.integers(0, 3, len(ends))
    lengths, low, high = FMIndex(text, depth=most).longest_matches(text, ends, most, own)
    runs = collections.Counter(tuple(text[at : at + n]) for n in range(1, most + 1) for at in range(len(text) - n + 1))
    for end, known, length, count in zip(ends, own, lengths, high - low):
        often = [n for n in range(1, most + 1) if runs[tuple(text[end - n : end])] > known]
        assert length == max(often, default=0)
        assert not length or count == runs[tuple(text[end - length : end])]


@pytest.mark.parametrize("window", [3, 13])
def test_smallest_owners_equal_a_search_per_window(window):
    """Stretches of few words, some of them longer than a streamed piece, some shared."""
    draw = np.random.default_rng(window)
    passage = draw.integers(0, 3, 60)
    parts = [passage[a : a + n] for a, n in zip(draw.integers(0, 20, 50), draw.integers(window, 40, 50))]
    parts += [draw.integers(0, 3, window + 5) for _ in range(20)] + [np.zeros(90, np.int64)]
    owner, shared = draw.integers(0, 1000, len(parts)), draw.integers(0, 4, len(parts)) == 0
    have = collections.defaultdict(list)
    for k, part in enumerate(parts):
        for at in range(len(part) - window + 1):
            have[tuple(part[at : at + window])].append(owner[k])
    first = np.cumsum([0] + [len(part) for part in parts])
    want = {
        (first[k] + at, k, min(have[run]))
        for k, part in enumerate(parts)
        for at in range(len(part) - window + 1)
        if len(have[run := tuple(part[at : at + window])]) > 1 or shared[k]
    }
    words = np.concatenate(parts).astype(np.uint64)
    got = list(zip(*substring_dedup.smallest_owners(words, np.diff(first), owner, shared, window)))
    assert len(got) == len(want) and set(got) == want


def test_a_common_phrase_spreads_over_shards():
    """Stretches around one phrase go to many shards, equal windows to the same one."""
    draw = random.Random(6)
    texts = [" ".join([*(f"a{draw.random()}" for _ in range(12)), "all rights are reserved", *(f"b{draw.random()}" for _ in range(12))]) for _ in range(500)]
    s = substring_dedup.Stretches([t.encode() for t in texts * 2], 5)
    s.file(5)
    anchors, n = np.unique(s.anchor, return_counts=True)
    hot = anchors[n > 2]
    assert len(hot) == 1
    s.keep(s.anchor == hot[0])
    windows = s.count.sum()
    s.split(hot)
    shard = substring_dedup.shard_of(s.anchor, 10)
    assert len(s.count) == windows and set(s.count) == {1}
    assert np.bincount(shard).max() < windows / 5
    assert len(set(zip(s.windows[s.start], shard))) == len(set(s.windows[s.start]))


def test_text_counts_and_fixed_rules(docs):
    want = {}
    for doc, text in texts_of(docs).items():
        words = WORD.findall(text)
        runs = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        hit = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
        want[doc] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit), failed)
    rows = quality_rules.judge_quality(docs).collect()
    assert {r[0]: tuple(r[1:7]) for r in rows} == want
    assert not any(r.kept and r.base_failed for r in rows)


def near(a, b):
    """One word replaced, inserted or deleted at most."""
    if abs(len(a) - len(b)) > 1:
        return False
    head = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[head:], b[head:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def test_repeated_lines_are_removed(docs):
    docs = docs.where("doc_id < 150")
    earlier, want = [], {}
    for doc, text in sorted(texts_of(docs).items()):
        kept = []
        for line in text.split("\n"):
            if not WORD.search(line):
                kept.append(line)
                continue
            words = line.split(" ")
            least = line_dedup.MIN_WORDS
            if not any(words == other or min(len(words), len(other)) >= least and near(words, other) for other in earlier):
                kept.append(line)
            earlier.append(words)
        want[doc] = "\n".join(kept)
    clean = line_dedup.remove_repeated_lines(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text or "" for r in clean.select("doc_id", "text").collect()} == want


def test_short_lines_and_lines_without_spaces_are_removed(spark):
    """Exact repeats go at any length; short lines that differ by a word, and blank ones, stay."""
    rows = [(1, "Read more\n\n这是一个没有空格的很长的句子\r\n \t"), (2, "Read more\n\nRead less\n这是一个没有空格的很长的句子\r\n \t\nRead more")]
    clean = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in clean} == {1: rows[0][1], 2: "\nRead less\n \t"}


def test_known_secrets(docs, spark):
    """Spans of the fixed patterns; the credentials added to the documents are made up."""
    made = ["token = 'abcdef'", "\x01 é API_KEY: sécret password:abc=12 secret=x1 token=abcdefg", "AKIA" + "Q1" * 10 + "AKIAX", "0" * 23 + "g" + "ab" * 13]
    rows = [(10_000 + k, t) for k, t in enumerate(made)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assign = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = {}
    for doc, text in texts_of(docs).items():
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        want[doc] = sorted(spans)
    rows = secrets.find_secrets(docs).collect()
    assert {r.doc_id: [tuple(s) for s in r.known] for r in rows} == want


def test_random_tokens_are_told_from_words(spark):
    """Tokens drawn at random are reported, long words with a number are not; all are made up."""
    draw = random.Random(3)
    letters = secrets.UPPER + secrets.LOWER + secrets.DIGITS
    keys = ["".join(draw.choices(letters, k=40)) for _ in range(50)]
    words = ["theinternationalisationofthesettlement2024", "see-the-release-notes-of-version-1-2-3-for-more"]
    rows = [(k, f"use {t} here") for k, t in enumerate(keys + words * 25)] + [(900, None), (901, "")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    hit = {r.doc_id for r in found if r.random}
    assert len(hit & set(range(50))) >= 47
    assert not hit - set(range(50))


def test_random_tokens_of_letters_or_digits_alone(spark):
    """Keys without digits or without letters are reported, long words are not; all are made up."""
    draw = random.Random(8)
    keys = ["".join(draw.choices(secrets.UPPER + secrets.LOWER, k=40)) for _ in range(40)]
    keys += ["".join(draw.choices(secrets.DIGITS, k=22)) for _ in range(40)]
    words = ["theinternationalisationofthesettlement", "see-the-release-notes-of-this-version-for-more", "-" * 30]
    rows = [(k, f"use {t} here") for k, t in enumerate(keys + words * 20)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    hit = {r.doc_id for r in found if r.random}
    assert len(hit & set(range(40))) >= 36 and len(hit & set(range(40, 80))) >= 36
    assert not hit - set(range(80))


def test_fingerprints_and_groups(docs):
    prints = {}
    for doc, text in texts_of(docs).items():
        words = [w for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))]
        shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {p: p for p in prints.values()}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    distinct = list(root)
    for k, p in enumerate(distinct):
        for q in distinct[:k]:
            if (p ^ q).bit_count() <= 3:
                root[top(p)] = top(q)
    least = {}
    for doc, p in prints.items():
        least[top(p)] = min(doc, least.get(top(p), doc))
    got = {r.doc_id: (r.simhash & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {doc: (p, least[top(p)]) for doc, p in prints.items()}


@pytest.mark.parametrize("cell", [16, 4096])
def test_groups_within_keys_of_any_size(spark, monkeypatch, cell):
    """Chains of near fingerprints in one key, dealt into several cells or not."""
    monkeypatch.setattr(simhash, "CELL", cell)
    draw = random.Random(1)
    words = [f"t{k}" for k in range(400)]
    rows = []
    for doc in range(150):
        words[draw.randrange(400)] = f"u{doc}"
        rows.append((doc, " ".join(words)))
    test_fingerprints_and_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))


def test_benchmark_passages_are_found(docs, spark, monkeypatch):
    benchmark = spark.read.parquet(os.path.join(data_dir("sf0.01"), "benchmark.parquet"))
    texts = texts_of(docs)
    some = [t for t in texts.values() if t][:60]
    made = [(1000 + k, t[k : k + 150]) for k, t in enumerate(some)] + [(5, "w1 W2"), (5, "w3"), (None, "w4 w5"), (6, None), (7, "!")]
    benchmark = benchmark.select("item_id", "text").union(spark.createDataFrame(made, "item_id bigint, text string"))
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words_of(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))

    phrases = collections.defaultdict(set)
    for item, text in benchmark.collect():
        words = words_of(text or "")
        for k in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[k : k + 10])].add(item)
    sizes = sorted({len(p) for p in phrases})
    want = {}
    for doc, text in texts.items():
        words, hit, items = words_of(text), set(), set()
        for k in range(len(words)):
            for n in sizes:
                if k + n <= len(words) and (found := phrases.get(tuple(words[k : k + n]))):
                    hit |= set(range(k, k + n))
                    items |= found
        want[doc] = (len(words), hit, items - {None})

    def found():
        rows = decontamination.find_benchmark(docs, benchmark).collect()
        return {r.doc_id: (r.n_words, {k for a, b in r.hit_spans for k in range(a, b)}, set(r.hit_items)) for r in rows}

    assert found() == want
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 15_000)  # several passes
    assert found() == want
    clean = decontamination.remove_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    for r in clean.select("doc_id", "text").collect():
        n, hit, _ = want[r.doc_id]
        assert words_of(r.text or "") == [w for k, w in enumerate(words_of(texts[r.doc_id])) if k not in hit]
        assert hit or (r.text or "") == texts[r.doc_id]


@pytest.mark.parametrize("items", [[], [(1, None), (2, "")]])
def test_words_are_counted_without_a_benchmark(spark, items):
    docs = spark.createDataFrame([(1, "one two, three"), (2, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.find_benchmark(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.hit_spans, r.hit_items) for r in rows} == {1: (3, [], []), 2: (0, [], [])}


def test_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.default_vocabulary())
    library.no_padding()
    library.no_truncation()
    rows = bpe.encode_documents(docs.select("doc_id", "text")).collect()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert len(rows) == docs.count()


def test_token_counts_equal_a_search_per_word(docs):
    costs = token_counts.zipf_costs(token_counts.default_vocabulary())
    known = {}

    def tokens(word):
        if word not in known:
            best = [(0, 0)]
            for end in range(1, len(word) + 1):
                pieces = [(k, costs[word[k:end]]) for k in range(max(0, end - 130), end) if word[k:end] in costs]
                best.append(min((best[k][0] + cost, best[k][1] + 1) for k, cost in pieces))
            known[word] = best[-1][1]
        return known[word]

    for r in token_counts.count_tokens(docs).collect():
        words = (r.text or "").encode().split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(tokens(b" " + w) for w in words))


def test_digests(spark):
    """The jobs state lists and texts as SHA-256 of their joined form."""
    data = data_dir("sf0.001")
    full = {r.doc_id: r for r in bpe.encode_documents(jobs.read(spark, data, "documents")).collect()}
    for r in jobs.encode_and_decode(spark, data).collect():
        ids = ",".join(map(str, full[r.doc_id].token_ids))
        assert r.ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((full[r.doc_id].text or "").encode()).hexdigest()
    prints = {r.doc_id: r.fingerprint for r in jobs.group_near_duplicates(spark, data).collect()}
    assert all(re.fullmatch("[0-9a-f]{16}", p) for p in prints.values())
    leaks = jobs.find_benchmark_leaks(spark, data)
    assert leaks.where((F.col("n_hit") > 0) != F.col("contaminated")).count() == 0


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "x\ny"), (1, "p\nx"), (2, "y\nq"), (2, "y\nq")]
    clean = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, clean)) == [(1, "p"), (1, "x\ny"), (2, "q"), (2, "q")]


def test_verdict_comes_before_the_distance(docs):
    assert quality_rules.judge_quality(docs).columns[-3:] == ["base_failed", "kept", "distance"]
