"""Quality rules: fixed limits on a text, then robust multivariate outliers.

Statistics of all texts of a language and source are summarised by a
minimum-covariance-determinant estimate: the mean and covariance of those three
quarters of the texts that lie closest together. Texts far from it, by Mahalanobis
distance, are rejected.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.llm.texts import WORD_BREAKS, BlockWords, column_bytes, covered, map_blocks, mix
from churnlake.session import shared_root

MIN_WORDS = 10
REPEAT_WINDOW = 5
REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
#: Share of a group's texts that the estimate rests on.
CORE = 0.75
STEPS = 4
#: Texts of smaller groups are judged among all texts of their language, those of smaller
#: languages among all texts. Fewer texts in all have no estimate.
MIN_GROUP = 60
#: Texts of a normally distributed group that lie beyond the limit.
REJECTED_SHARE = 1e-6
#: Least standard deviation that each statistic is taken to have.
LEAST_SPREAD = 0.08
VECTOR = ["word_length", "symbol_share", "upper_share", "repeat_share", "dup_line_share"]


def text_counts(texts: list[bytes | None]) -> dict[str, object]:
    """The counts of each text, and how many upper-case letters and lines with a word it has."""
    words = BlockWords(texts)
    n = len(texts)
    at, hashes = words.windows(REPEAT_WINDOW)
    _, which, times = np.unique(mix(hashes ^ mix(words.doc[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    repeated = covered(at[times[which] > 1], REPEAT_WINDOW, len(words.hashes))
    raw = np.frombuffer(words.raw, np.uint8)
    doc_ends = np.append(words.offsets[1:], len(raw))

    def count(mask):
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[doc_ends] - total[words.offsets]

    is_break, is_symbol = np.zeros(256, bool), np.zeros(256, bool)
    is_break[list(WORD_BREAKS)] = True
    is_symbol[list(SYMBOLS)] = True
    lines = [[x for x in (t or b"").split(b"\n") if x.strip()] for t in texts]
    return {
        "n_words": words.counts,
        "word_chars": count(~is_break[raw] & ((raw & 0xC0) != 0x80)),
        "n_symbols": count(is_symbol[raw]),
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": np.bincount(words.doc[repeated], minlength=n),
        "n_lines": list(map(len, lines)),
        "n_upper": count((raw >= 65) & (raw <= 90)),
    }


def squared_distance(mean: str, precision: str) -> F.Column:
    """Squared Mahalanobis distance of column ``x`` from a row's own estimate."""
    k = len(VECTOR)
    off = [F.col("x")[i] - F.col(mean)[i] for i in range(k)]
    terms = [off[i] * off[j] * F.col(precision)[i * k + j] * (1 if i == j else 2) for i in range(k) for j in range(i, k)]
    return sum(terms[1:], terms[0])


def estimates(members: DataFrame) -> DataFrame:
    """Mean and inverse covariance of ``x`` per group and start, with the log determinant."""
    k = len(VECTOR)
    x = [F.col("x")[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    summed = members.groupBy("group", "start").agg(
        F.array(*[F.avg(c) for c in x]).alias("mean"),
        F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("covariance"),
    )

    def invert(frames):
        for frame in frames:
            precision, volume = [], []
            for values in frame.pop("covariance"):
                matrix = np.zeros((k, k))
                for (i, j), v in zip(pairs, values):
                    matrix[i, j] = matrix[j, i] = v
                matrix += np.eye(k) * LEAST_SPREAD**2
                precision.append(np.linalg.inv(matrix).ravel())
                volume.append(np.linalg.slogdet(matrix)[1])
            yield frame.assign(precision=precision, volume=volume)

    return summed.mapInPandas(
        invert, "group string, start int, mean array<double>, precision array<double>, volume double"
    )


def core_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group of ``vectors`` (``group``, ``x``).

    Two starts, from medians and median deviations, are improved by steps that keep
    the closest ``CORE`` of a group and estimate anew. The start that ends with the
    smaller determinant wins. Its ``typical`` is the median squared distance.
    """
    k = len(VECTOR)

    def medians(of):
        return F.array(*[F.percentile_approx(of(i), 0.5, 10_000) for i in range(k)])

    middle = vectors.groupBy("group").agg(medians(lambda i: F.col("x")[i]).alias("middle"))
    off = vectors.join(middle, "group")
    spread = off.groupBy("group", "middle").agg(
        medians(lambda i: F.abs(F.col("x")[i] - F.col("middle")[i])).alias("spread")
    )
    scaled = [
        F.pow((F.col("x")[i] - F.col("middle")[i]) / (1.4826 * F.col("spread")[i] + LEAST_SPREAD), 2) for i in range(k)
    ]
    near = vectors.join(spread.checkpoint(), "group").select(
        "group", "x", F.posexplode(F.array(sum(scaled[1:], scaled[0]), F.greatest(*scaled))).alias("start", "distance")
    )
    for step in range(STEPS):
        limit = near.groupBy("group", "start").agg(F.percentile_approx("distance", CORE, 10_000).alias("limit"))
        core = near.join(limit, ["group", "start"]).where("distance <= limit")
        found = estimates(core).checkpoint()
        near = vectors.join(found, "group").withColumn("distance", squared_distance("mean", "precision"))
    typical = near.groupBy("group", "start").agg(F.percentile_approx("distance", 0.5, 10_000).alias("typical"))
    best = found.join(typical, ["group", "start"]).groupBy("group")
    return best.agg(F.min_by(F.struct("mean", "precision", "typical"), F.struct("volume", "start")).alias("e")).select(
        "group", "e.*"
    )


def chi_squared_quantile(p: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    a = 2 / (9 * degrees)
    return degrees * (1 - a + NormalDist().inv_cdf(p) * a**0.5) ** 3


def judge_quality(
    docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """The counts and verdict of every document: ``id``, counts, ``base_failed``, ``kept``, ``distance``.

    ``base_failed`` holds for texts with under ``MIN_WORDS`` words, or with more
    than ``REPEAT_PERCENT`` percent of them in runs of five that recur in the text.
    A NULL text has no words. NULL is a language and a source like any other.
    ``distance`` is relative to the limit: above 1 a text is rejected; NULL where
    there are too few texts in all for an estimate.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source")
    )
    counts = T.StructType.fromDDL(f"{COUNTS}, n_lines bigint, n_upper bigint")
    schema = T.StructType([*rows.drop("text").schema.fields, *counts.fields])

    def per_block(block):
        own = {name: block.column(name) for name in ("id", "lang", "source")}
        return own | text_counts(column_bytes(block, "text"))

    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {REPEAT_PERCENT} * n_words"
    share = {
        "word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbol_share": F.sqrt(F.col("n_symbols") / F.col("n_words")),
        "upper_share": F.sqrt(F.col("n_upper") / F.col("word_chars")),
        "repeat_share": F.col("n_repeat_words") / F.col("n_words"),
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
    }
    counted = map_blocks(rows, per_block, schema, "text").withColumn("base_failed", F.expr(failed))
    counted = counted.withColumn("x", F.when(F.col("n_words") > 0, F.array(*[share[v] for v in VECTOR]))).checkpoint()

    name = F.concat(F.lit("source "), F.to_json(F.struct("lang", "source")))
    pool = F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    sizes = counted.where("x IS NOT NULL").groupBy(name.alias("own"), pool.alias("pool")).count()
    pools = sizes.groupBy("pool").agg(F.sum("count").alias("pooled"))
    group = F.when(F.col("count") >= MIN_GROUP, F.col("own")).when(F.col("pooled") >= MIN_GROUP, F.col("pool")).otherwise("all")
    groups = sizes.join(pools, "pool").select("own", group.alias("group")).checkpoint()
    grouped = counted.withColumn("own", name).join(groups, "own", "left").drop("own").checkpoint()
    # A text counts in each group that judges some text and that it belongs to.
    members = grouped.where("x IS NOT NULL").select(F.explode(F.array(name, pool, F.lit("all"))).alias("group"), "x")
    vectors = members.join(groups.select("group").distinct(), "group", "left_semi")
    enough = vectors.groupBy("group").count().where(F.col("count") >= MIN_GROUP).select("group")
    found = core_estimates(vectors.join(enough, "group", "left_semi"))
    # An estimate from the closest texts is too narrow, by as much as the median
    # distance exceeds that of a normal distribution.
    limit, median = (chi_squared_quantile(p, len(VECTOR)) for p in (1 - REJECTED_SHARE, 0.5))
    narrow = F.greatest(F.col("typical") / median, F.lit(1.0))
    distance = squared_distance("mean", "precision") / narrow / limit
    return (
        grouped.join(found, "group", "left")
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= 1))
        .select(F.col("id").alias(id), *counts.names[:5], "base_failed", "kept", "distance")
    )


def keep_good(docs: DataFrame, id: str = "doc_id", **columns) -> DataFrame:
    """The documents that pass, as they are. Documents whose id is NULL stay."""
    rejected = judge_quality(docs, id, **columns).where("NOT kept").select(F.col(id))
    return docs.join(rejected, id, "left_anti").select(*docs.columns)
