"""Fitted corpus models on texts they have not seen, and the pipeline as a whole."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlake.llm import jobs, kneser_ney, language, quality_rules
from tests.conftest import data_dir
from tests.llm.test_exact_results import SCHEMA, odd_rows


def test_language_of_held_out_documents(spark):
    data = data_dir("sf0.01")
    found = jobs.identify_languages(spark, data).where("held_out")
    truth = jobs.read(spark, data, "documents").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_language_of_odd_rows(spark):
    # Made-up texts of marks and emoji alone, and of letters beyond the basic plane.
    more = [(500, "😀 🎉 12", "en", "s", "x", "y", "z"), (501, "𐐀𐐁", "en", "s", "x", "y", "z")]
    docs = spark.createDataFrame(odd_rows() + more, SCHEMA)
    model = language.fit_language_model(docs)
    rows = language.predict_language(docs, model).collect()
    for r in rows:
        has_letter = any(c.isalpha() for c in r.text or "")
        assert r.lang_pred == ("en" if has_letter else "und")
        assert 0 <= r.score <= 1 and (has_letter or r.score == 0)
    assert language.fit_language_model(docs.where("false")) is None
    assert {r.lang_pred for r in language.predict_language(docs, None).collect()} == {"und"}


def test_perplexity_equals_a_count_in_memory(spark):
    """All trusted texts but each one's own n-grams count; the texts are made up of random words."""
    draw = random.Random(2)
    texts = {k: " ".join(draw.choices("abcdefgh", range(8, 0, -1), k=draw.randint(1, 30))) for k in range(40)}
    texts |= {40: "a b z z a", 41: "一二a", 42: "二一 b"}
    trusted = [k for k in texts if k % 2]
    words = {k: ["<", "<", *re.findall("[a-z]|[一二]", t), ">"] for k, t in texts.items()}
    counts, owners = [collections.Counter() for _ in range(4)], collections.defaultdict(set)
    for k in trusted:
        for at in range(2, len(words[k])):
            counts[3][tuple(words[k][at - 2 : at + 1])] += 1
        for at in range(1, len(words[k])):
            for size in (1, 2, 3):
                owners[tuple(words[k][max(0, at - size + 1) : at + 1])].add(k)
    for size in (2, 1):
        counts[size].update(gram[1:] for gram in counts[size + 1])
    cut = [None]
    for size in (1, 2, 3):
        n1, n2, n3, n4 = (max(1, sum(n == k for n in counts[size].values())) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
        cut.append([min(max(0.1, x), k + 0.9) for k, x in enumerate(found)])
    after = collections.defaultdict(list)
    for size in (1, 2, 3):
        for gram, n in counts[size].items():
            after[gram[:-1]].append((n, cut[size][min(n, 3) - 1]))

    def chance(gram):
        if gram == ():
            return 1 / (len(counts[1]) + 1)
        own, context = counts[len(gram)][gram], gram[:-1]
        if context not in after:
            return chance(gram[1:])
        total = sum(n for n, _ in after[context])
        seen = own - cut[len(gram)][min(own, 3) - 1] if own else 0
        return seen / total + sum(d for _, d in after[context]) / total * chance(gram[1:])

    for context in after:
        assert abs(sum(chance((*context, w)) for (w,) in counts[1]) + chance((*context, "?")) - 1) < 1e-9
    docs = spark.createDataFrame([(k, t, "en") for k, t in texts.items()], "doc_id bigint, text string, lang string")
    found = kneser_ney.score_documents(docs, docs.where("doc_id % 2 = 1")).collect()
    assert len(found) == len(texts)
    for r in found:
        own = words[r.doc_id]
        grams = [tuple(own[at - 2 : at + 1]) for at in range(2, len(own))]
        if any(owners[g[k:]] == {r.doc_id} for g in grams for k in range(3)):
            continue
        want = math.exp(-sum(math.log(chance(g)) for g in grams) / len(grams))
        assert math.isclose(r.perplexity, want, rel_tol=1e-5)


def test_words_in_senseless_order_are_rejected(spark):
    """Made-up texts of one grammar pass; the same words in any order fail."""
    draw = random.Random(4)
    parts = [["the", "a", "один"], ["old", "small", "новый"], ["dog", "bird", "дом"], ["sees", "likes", "знает"]]
    good = {k: [draw.choice(parts[at % 4]) for at in range(60)] for k in range(300)}
    mixed = {1000 + k: draw.sample(words, len(words)) for k, words in good.items() if k < 50}
    rows = [(k, " ".join(words), "en") for k, words in (good | mixed).items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in kneser_ney.score_documents(docs, docs.where("doc_id < 200")).collect() if r.kept}
    assert len(kept & set(range(200, 300))) >= 95
    assert not kept & set(mixed)


@pytest.mark.parametrize("judge", ["perplexity", "rules"])
def test_quality_verdicts_follow_labels(spark, judge):
    """Most documents labelled as bad are rejected, nearly all good ones stay."""
    data = data_dir("sf0.1")
    found = jobs.score_text_quality(spark, data) if judge == "perplexity" else jobs.judge_documents(spark, data)
    kept = found.join(jobs.read(spark, data, "labels"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("double")))
    kept = dict(kept.collect())
    assert kept[1] > 0.97
    assert kept[0] < 0.5


def test_outliers_of_small_groups_are_rejected(spark):
    """Made-up texts: one full of marks in a small source, one in a small language."""
    draw = random.Random(7)

    def text(mark=""):
        return " ".join(mark + "".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(80))

    rows = [(k, text(), "en", "large") for k in range(200)]
    rows += [(200, text(), "en", "small"), (201, text("#$%&|<>" * 3), "en", "small"), (202, text(), "fr", "s"), (203, text("#$%&|<>" * 3), "fr", "s")]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    kept = {r.doc_id: r.kept for r in found.where("doc_id >= 200").collect()}
    assert kept == {200: True, 201: False, 202: True, 203: False}


def test_quality_models_take_odd_rows(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    for rows in (docs, docs.where("false")):
        scored = kneser_ney.score_documents(rows, rows.select("doc_id").where("doc_id < 30")).collect()
        assert len(scored) == rows.count()
        assert not any(r.kept for r in scored if r.perplexity is None)
        assert quality_rules.keep_good(rows).columns == docs.columns


def test_pipeline(spark):
    data = data_dir("sf0.01")
    before = jobs.read(spark, data, "documents")
    after = corpus_pipeline.run(spark, data)
    assert after.columns == [*before.columns, "token_ids", "decoded"]
    assert after.where("decoded <> text").count() == 0
    assert 0.5 * before.count() < after.count() < before.count()


@pytest.mark.parametrize("table", ["odd", "rows", "none"])
def test_stages_take_odd_rows(spark, table):
    if table == "odd":
        docs = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet"))
    else:
        docs = spark.createDataFrame(odd_rows() if table == "rows" else [], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data_dir("odd"))
        assert out.columns == docs.columns
        assert out.count() <= docs.count()
