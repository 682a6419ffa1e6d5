"""Document perplexity under an interpolated modified Kneser-Ney model of word trigrams.

The model learns from all trusted texts, and its tables grow with them: counts and
probabilities stay in Spark. In an interpolated model the log probability of a word
is a sum over the n-grams that end at it: each one known adds what it changes, each
one unknown adds nothing. So every n-gram has one weight, and a document's score is
the sum of the weights of its n-grams. Weights and the documents' n-grams are dealt
into shards by hash and meet there.

A trusted text is scored as if the model had not read it: n-grams that no other
trusted text has don't count. What is too perplexing is a quantile of these scores.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.substring_dedup import by_shard, longs, pack, shard_of, unpack
from churnlake.llm.texts import BlockWords, column_bytes, map_blocks, mix, window_hashes
from churnlake.session import fresh_location, shared_root

#: Share of a language's trusted texts that pass.
TRUSTED_SHARE = 0.995
#: Ids up to this many are sent to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Text whose n-grams are counted and sent together.
BLOCK_BYTES = 4_000_000
#: Text whose n-grams make up a shard.
SHARD_BYTES = 12_000_000
#: Bytes of an n-gram's hash that stand for it in a shard.
KEY_BYTES = 5
#: What stands before and behind each text; no small numbers, as those are mixed into keys for texts.
START, END = np.uint64(0x9D39247E33776D41), np.uint64(0x2AF7398005AAA5C7)
#: Characters of scripts without spaces between words: each is a word.
UNSPACED = re.compile("([฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff])")


def spaced(text: bytes | None) -> bytes:
    if text is None or text.isascii():
        return text or b""
    return UNSPACED.sub(r" \1 ", text.decode()).encode()


def symbols_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two starts, the words and an end for each text with a word: hashes, text number and place; and words per text."""
    words = BlockWords([spaced(t) for t in texts])
    sizes = words.counts + 3
    doc = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols = np.full(len(doc), START)
    symbols[np.arange(len(words.hashes)) + 3 * words.doc + 2] = words.hashes
    symbols[np.cumsum(sizes) - 1] = END
    kept = words.counts[doc] > 0
    return symbols[kept], doc[kept], place[kept], words.counts


def count_trigrams(block: pa.RecordBatch) -> dict[str, object]:
    """Distinct trigrams of a block of texts, their number, and the least and greatest name of a text that has them."""
    symbols, doc, place, _ = symbols_of(column_bytes(block, "text"))
    at = np.flatnonzero(place >= 2)
    _, first, same, n = np.unique(window_hashes(symbols, 3)[at - 2], return_index=True, return_inverse=True, return_counts=True)
    last = np.zeros(len(first), np.int64)
    np.maximum.at(last, same, np.arange(len(at)))
    names = block.column("name").to_numpy()
    a, b = names[doc[at[first]]], names[doc[at[last]]]
    own = {name: symbols[at[first] - back].view(np.int64) for name, back in (("u", 2), ("v", 1), ("w", 0))}
    return own | {"n": n, "least": np.minimum(a, b), "most": np.maximum(a, b)}


def discounts(grams: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts of counts 1, 2 and 3 or more."""
    found = {r["n"]: r["count"] for r in grams.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (max(1, found.get(k, 0)) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.9, 2.9]).tolist()


def discount(d: list[float]) -> Column:
    return F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])


def followed(grams: DataFrame, d: list[float], *context: str) -> DataFrame:
    """Of each context: how much follows it, the share ``back`` left to shorter n-grams, and which texts have it."""
    return grams.groupBy(*context).agg(
        F.sum("n").alias("total"), (F.sum(discount(d)) / F.sum("n")).alias("back"),
        F.min("least").alias("from"), F.max("most").alias("to"),
    )


def fit_model(trusted: DataFrame) -> tuple[DataFrame, float]:
    """Weights of all n-grams of trusted texts (``name``, ``text``), and the log probability of an unknown word.

    Rows have the words ``u``, ``v``, ``w`` (NULL in shorter n-grams), a ``weight``, and
    as ``owner`` the name of the only text with that n-gram, or 0. An n-gram has two
    rows if others follow it. Lower orders count the different words seen before
    an n-gram, not its uses.
    """
    spark = trusted.sparkSession
    place = fresh_location(spark, "ngrams")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{place}/{name}")
        return spark.read.parquet(f"{place}/{name}")

    texts = [F.min("least").alias("least"), F.max("most").alias("most")]
    schema = "u bigint, v bigint, w bigint, n bigint, least bigint, most bigint"
    threes = kept(map_blocks(trusted, count_trigrams, schema, block_bytes=BLOCK_BYTES).groupBy("u", "v", "w").agg(F.sum("n").alias("n"), *texts), "3")
    twos = kept(threes.groupBy("v", "w").agg(F.count("*").alias("n"), *texts), "2")
    ones = kept(twos.groupBy("w").agg(F.count("*").alias("n"), *texts), "1")
    d1, d2, d3 = map(discounts, (ones, twos, threes))
    words, total, left = ones.agg(F.count("*"), F.sum("n"), F.sum(discount(d1))).first()
    unknown = (left / total if words else 1.0) / (words + 1)

    ones = ones.withColumn("p1", (F.col("n") - discount(d1)) / F.lit(float(total or 1)) + unknown)
    after_one = followed(twos, d2, "v")
    twos = twos.join(after_one.select("v", "total", "back"), "v").join(ones.select("w", "p1"), "w")
    twos = kept(twos.withColumn("p2", (F.col("n") - discount(d2)) / F.col("total") + F.col("back") * F.col("p1")), "2p")
    after_two = followed(threes, d3, "u", "v")
    threes = threes.join(after_two.select("u", "v", "total", "back"), ["u", "v"]).join(twos.select("v", "w", "p2"), ["v", "w"])
    p3 = (F.col("n") - discount(d3)) / F.col("total") + F.col("back") * F.col("p2")

    def weights(rows, names, p, least="least", most="most"):
        words = [F.col(c).alias(w) if c else F.lit(None).cast("bigint").alias(w) for w, c in zip("uvw", names)]
        owner = F.when(F.col(least) == F.col(most), F.col(least)).otherwise(0)
        return rows.select(*words, F.log(p).alias("weight"), owner.alias("owner"))

    found = [
        weights(ones, [None, None, "w"], F.col("p1") / unknown),
        weights(after_one, [None, None, "v"], F.col("back"), "from", "to"),
        weights(twos, [None, "v", "w"], F.col("p2") / F.col("back") / F.col("p1")),
        weights(after_two, [None, "u", "v"], F.col("back"), "from", "to"),
        weights(threes, ["u", "v", "w"], p3 / F.col("back") / F.col("p2")),
    ]
    model = found[0]
    for rows in found[1:]:
        model = model.unionAll(rows)
    return model, float(np.log(unknown))


def rows_of(docs: DataFrame, ids: DataFrame, id: str) -> DataFrame:
    """Documents whose id is in ``ids``; the ids are broadcast if there are few enough."""
    ids = ids.select(F.col(id)).distinct()
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, id, "left_semi")


def binaries(rows: dict[str, list], **kinds: pa.DataType) -> pa.Table:
    return pa.table({name: pa.array(values, kinds.get(name, pa.binary())) for name, values in rows.items()})


def joined(rows: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def sum_weights(docs: DataFrame, model: DataFrame, shards: int) -> DataFrame:
    """``name``, the number of ``words`` (ends included) and the ``total`` weight of each text with a word."""

    def deal_weights(batches):
        for batch in batches:
            own = {c: batch.column(c).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) for c in "uvw"}
            size = 3 - batch.column("v").is_null().to_numpy(zero_copy_only=False) - batch.column("u").is_null().to_numpy(zero_copy_only=False).astype(int)
            keys = np.zeros(batch.num_rows, np.uint64)
            for k in (1, 2, 3):
                at = size == k
                keys[at] = window_hashes(np.stack([own[c][at] for c in "uvw"[3 - k :]], axis=1).ravel(), k)[::k]
            weights, owners = batch.column("weight").to_numpy(), batch.column("owner").to_numpy()
            out = {"shard": [], "keys": [], "weights": [], "owners": []}
            for shard, at in by_shard(shard_of(keys, shards)):
                out["shard"].append(shard)
                out["keys"].append(pack(keys[at], KEY_BYTES))
                out["weights"].append(weights[at].astype("<f4").tobytes())
                out["owners"].append(longs(owners[at]))
            yield from binaries(out, shard=pa.int32()).to_batches()

    def deal_ngrams(block):
        symbols, doc, place, counts = symbols_of(column_bytes(block, "text"))
        names = block.column("name").to_numpy()
        ends = [np.flatnonzero(place >= least) for least in (1, 1, 2)]
        keys = np.concatenate([window_hashes(symbols, k + 1)[at - k] for k, at in enumerate(ends)])
        owner = doc[np.concatenate(ends)]
        _, one, times = np.unique(mix(keys ^ mix(owner.astype(np.uint64))), return_index=True, return_counts=True)
        keys, owner = keys[one], owner[one]
        shard = shard_of(keys, shards)
        order = np.argsort(shard * len(names) + owner)
        keys, owner, times, shard = keys[order], owner[order], times[order], shard[order]
        # A text's number of words goes with its first n-gram.
        words = np.zeros(len(keys), np.int64)
        texts, first = np.unique(owner, return_index=True)
        words[first] = counts[texts] + 1
        out = {name: [] for name in ("shard", "block", "names", "sizes", "words", "keys", "times")}
        for number, at in by_shard(shard):
            heads = np.flatnonzero(np.diff(owner[at], prepend=-1))
            out["shard"].append(number)
            out["block"].append(names[0])
            out["names"].append(longs(names[owner[at][heads]]))
            out["sizes"].append(np.diff(np.append(heads, len(at))).astype("<i4").tobytes())
            out["words"].append(longs(np.add.reduceat(words[at], heads)))
            out["keys"].append(pack(keys[at], KEY_BYTES))
            out["times"].append(times[at].astype("<i4").tobytes())
        return out

    def meet(asked, known):
        out = {"block": asked["block"].to_pylist(), "names": asked["names"].to_pylist(), "words": asked["words"].to_pylist(), "totals": []}
        keys = unpack(b"".join(known["keys"].to_pylist()), KEY_BYTES)
        order = np.argsort(keys)
        heads = np.flatnonzero(np.diff(keys[order].view(np.int64), prepend=-1))
        weights = np.add.reduceat(joined(known, "weights", "<f4")[order], heads, dtype=float) if len(keys) else np.zeros(0)
        owners = joined(known, "owners", "<i8")[order][heads]
        keys = keys[order][heads]
        for names, sizes, own, times in zip(*(asked[c].to_pylist() for c in ("names", "sizes", "keys", "times"))):
            names, own = np.frombuffer(names, "<i8"), unpack(own, KEY_BYTES)
            doc = np.repeat(np.arange(len(names)), np.frombuffer(sizes, "<i4"))
            at = np.searchsorted(keys, own)
            hit = np.flatnonzero(at < len(keys))
            hit = hit[keys[at[hit]] == own[hit]]
            hit = hit[owners[at[hit]] != names[doc[hit]]]
            total = np.bincount(doc[hit], weights[at[hit]] * np.frombuffer(times, "<i4")[hit], len(names))
            out["totals"].append(total.astype("<f8").tobytes())
        return binaries(out, block=pa.int64())

    def add_up(parts):
        names, same = np.unique(joined(parts, "names", "<i8"), return_inverse=True)
        words, totals = (np.bincount(same, joined(parts, c, k), len(names)) for c, k in (("words", "<i8"), ("totals", "<f8")))
        return pa.table({"name": names, "words": words.astype(np.int64), "total": totals})

    known = model.mapInArrow(deal_weights, "shard int, keys binary, weights binary, owners binary")
    schema = "shard int, block bigint, names binary, sizes binary, words binary, keys binary, times binary"
    asked = map_blocks(docs, deal_ngrams, schema, block_bytes=BLOCK_BYTES)
    answers = asked.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(
        meet, "block bigint, names binary, words binary, totals binary"
    )
    sums = answers.groupBy("block").applyInArrow(add_up, "name bigint, words bigint, total double")
    return sums.groupBy("name").agg(F.sum("words").alias("words"), F.sum("total").alias("total"))


def score_documents(
    docs: DataFrame, trusted_ids: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
    share: float = TRUSTED_SHARE,
) -> DataFrame:
    """``id``, ``perplexity`` per word, the ``limit`` of its language, and ``kept``.

    A text passes if its perplexity is at most the ``share`` quantile of trusted
    texts in its language, or in all languages where it has none. NULL is a language
    like any other. Texts that are NULL or have no word have no perplexity and don't
    pass. Without trusted texts every other text passes.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.withColumn("name", F.xxhash64("id", "text"))
    ids = trusted_ids.select(F.col(id).alias("id"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model, unknown = fit_model(rows_of(rows, ids, "id").select("name", "text"))
    sums = sum_weights(rows.select("name", "text"), model, 1 + size // SHARD_BYTES)
    perplexity = F.exp(-F.col("total") / F.col("words") - unknown)
    scored = rows.drop("text").join(sums, "name", "left").select("id", "lang", perplexity.alias("perplexity")).checkpoint()
    trusted = rows_of(scored, ids, "id")
    quantile = F.percentile_approx("perplexity", share, 10_000).alias("limit")
    limits = trusted.groupBy(F.col("lang").alias("of")).agg(quantile)
    overall = trusted.agg(quantile).first()["limit"]
    return (
        scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
        .withColumn("limit", F.coalesce("limit", F.lit(overall).cast("double"), F.lit(float("inf"))))
        .select(
            F.col("id").alias(id), "perplexity", "limit",
            F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)).alias("kept"),
        )
    )
