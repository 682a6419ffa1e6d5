"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. Document frequencies come
from all labelled texts; the weights are fitted on a bounded sample of them with
follow-the-regularised-leader steps under an elastic-net penalty, then a
temperature is chosen on sampled texts the fit has not seen.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.texts import column, map_blocks, with_columns

BUCKETS = 1 << 15
LONGEST_GRAM = 3
#: Labelled texts drawn for the fit, per language (expected number).
SAMPLE_PER_LANGUAGE = 400
BLOCK_BYTES = 2_000_000
#: Whether each character is a letter.
LETTERS = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
UNKNOWN = "und"


def gram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every n-gram, and which texts have a letter.

    Letters are lower-cased, runs of anything else become one space, and grams of
    one to ``LONGEST_GRAM`` characters stay within a text.
    """
    codes = np.frombuffer("\n".join([(t or "").lower() for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len((t or "").lower()) + 1 for t in texts), np.int64, len(texts))
    doc = np.repeat(np.arange(len(texts)), sizes)[: len(codes)]
    letter = LETTERS[codes]
    kept = letter | np.r_[True, letter[:-1]]
    codes, doc, letter = np.where(letter, codes, 32)[kept].astype(np.uint64), doc[kept], letter[kept]
    buckets, owners = [], []
    gram = np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        m = max(0, len(codes) - n + 1)
        gram = gram[:m] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :] + np.uint64(n)
        inside = doc[:m] == doc[n - 1 :]
        buckets.append(((gram * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 15))[inside].astype(np.int32))
        owners.append(doc[:m][inside])
    found = np.bincount(doc[letter], minlength=len(texts)) > 0
    return np.concatenate(buckets), np.concatenate(owners), found


@dataclass
class LanguageModel:
    languages: list[str]
    #: Weight of one n-gram per bucket and language, its IDF included.
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Class probabilities of each text, and which texts have a letter."""
        bucket, doc, found = gram_buckets(texts)
        totals = np.maximum(np.bincount(doc, minlength=len(texts)), 1)
        scores = [np.bincount(doc, w[bucket], len(texts)) / totals for w in self.weights]
        return softmax((np.stack(scores, axis=1) + self.bias) / self.temperature), found


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows, classes: int, alpha=0.5, beta=1.0, l1=0.002, l2=0.001, epochs=4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from (class, buckets, values) rows, by per-coordinate FTRL steps."""
    z, n = np.zeros((classes, BUCKETS + 1)), np.zeros((classes, BUCKETS + 1))

    def weights(at):
        shrunk = np.sign(z[:, at]) * np.maximum(np.abs(z[:, at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[:, at])) / alpha + l2)

    for _ in range(epochs):
        for label, buckets, values in rows:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            error = softmax(w @ x)
            error[label] -= 1
            step = error[:, None] * x
            z[:, at] += step - (np.sqrt(n[:, at] + step**2) - np.sqrt(n[:, at])) / alpha * w
            n[:, at] += step**2
    w = weights(slice(None))
    return w[:, :-1], w[:, -1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that gives held-back labels the highest likelihood."""
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_language_model(
    labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel | None:
    """Learn from rows with a text and a language; None if there are none.

    The sample of a language takes ids whose hash lies below a bound that is set so
    that about ``per_language`` rows are expected. A fifth of it sets the temperature.
    """
    rows = labelled.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")

    def frequencies(block):
        bucket, doc, _ = gram_buckets(column(block, "text"))
        seen = np.zeros((block.num_rows, BUCKETS), bool)
        seen[doc, bucket] = True
        langs, n = np.unique(np.array(column(block, "lang"), object), return_counts=True)
        counts = seen.sum(axis=0)
        used = np.flatnonzero(counts)
        return {
            "bucket": [*used.tolist(), *[None] * len(langs)],
            "lang": [*[None] * len(used), *langs.tolist()],
            "n": [*counts[used].tolist(), *n.tolist()],
        }

    counted = map_blocks(rows, frequencies, "bucket int, lang string, n bigint", "text", BLOCK_BYTES)
    counted = counted.groupBy("bucket", "lang").agg(F.sum("n").alias("n")).collect()
    sizes = {r.lang: r.n for r in counted if r.lang is not None}
    if not sizes:
        return None
    languages = sorted(sizes)
    frequency = np.zeros(BUCKETS)
    for r in counted:
        if r.bucket is not None:
            frequency[r.bucket] = r.n
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1

    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6
    wanted = F.lit(False)
    for name, n in sizes.items():
        wanted |= (F.col("lang") == name) & (draw < per_language / n)

    def features(block):
        bucket, doc, _ = gram_buckets(column(block, "text"))
        out = {"label": [languages.index(x) for x in column(block, "lang")], "buckets": [], "amounts": []}
        order, ends = np.argsort(doc, kind="stable"), np.cumsum(np.bincount(doc, minlength=block.num_rows))
        for own in np.split(bucket[order], ends[:-1]):
            buckets, n = np.unique(own, return_counts=True)
            out["buckets"].append(buckets)
            out["amounts"].append((100 * n / max(1, len(own)) * idf[buckets]).astype(np.float32))
        return out

    drawn = rows.where(wanted).orderBy(F.xxhash64("id", F.lit(1)))
    sample = map_blocks(drawn, features, "label int, buckets array<int>, amounts array<float>", "text", BLOCK_BYTES)
    sample = [(r.label, np.array(r.buckets, np.int64), np.array(r.amounts)) for r in sample.collect()]
    held, learned = sample[::5], [r for k, r in enumerate(sample) if k % 5] or sample
    w, bias = fit_ftrl(learned, len(languages))
    scores = np.array([w[:, b] @ x + bias for _, b, x in held]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, np.array([r[0] for r in held], np.int64)) if held else 1.0
    return LanguageModel(languages, (w * idf * 100).astype(np.float32), bias, temperature)


def predict_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text
    without a model. Existing columns of those names are replaced.
    """
    kept, schema = with_columns(docs, "lang_pred string, score double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def per_block(block):
        own = {name: block.column(name) for name in block.schema.names}
        model = shared.value
        if model is None:
            return own | {"lang_pred": [UNKNOWN] * block.num_rows, "score": [0.0] * block.num_rows}
        p, found = model.probabilities(column(block, text))
        best = p.argmax(axis=1)
        return own | {
            "lang_pred": [model.languages[k] if f else UNKNOWN for k, f in zip(best.tolist(), found.tolist())],
            "score": np.where(found, p.max(axis=1), 0.0),
        }

    return map_blocks(kept, per_block, schema, text, BLOCK_BYTES)
