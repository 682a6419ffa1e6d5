"""Sampling and splitting whose membership depends only on keys.

A seeded ``DataFrame.sample`` changes with partitioning and row order. These
operators draw from :func:`churnlake.functions.hashing.portable_hash`, so the
same seed selects the same keys on any cluster and in any engine.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.hashing import portable_hash
from churnlake.session import shared_root

#: Rows of offsets up to this many are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def sample_fraction(
    df: DataFrame, fraction: float, key: str | None = None, seed: int = 0
) -> DataFrame:
    """Keep each row with probability ``fraction``.

    With a ``key`` a row is kept when its portable hash is below the fraction,
    which is exact and repeatable; without one Spark's Bernoulli sampler is
    used (repeatable only for a fixed partitioning).
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(portable_hash(seed, key) < F.lit(float(fraction)))


def class_quotas(counts: DataFrame, fraction: float | Fraction) -> DataFrame:
    """Add ``quota``, the rows of each class in the first part, to ``label`` and ``n`` of all classes.

    ``floor(f * n)`` rows go to the first part in total. Each class gets
    ``floor(f * n_c)``; the rows still missing go one each to the classes with
    the largest remainders, ties to the smaller label, NULL last. Whole numbers
    avoid floating-point edge cases.
    """
    f = Fraction(str(fraction))
    product = F.col("n").cast("decimal(38,0)") * F.lit(f.numerator).cast("decimal(18,0)")
    parts = counts.withColumn("_p", product.cast("decimal(38,0)")).select(
        "*", F.expr(f"_p div {f.denominator}").alias("_low"), F.expr(f"_p % {f.denominator}").alias("_rest")
    )
    everything = Window.partitionBy()
    total = F.floor(F.sum("_p").over(everything) / f.denominator) - F.sum("_low").over(everything)
    by_remainder = Window.orderBy(F.desc("_rest"), F.asc_nulls_last("label"))
    extra = (F.row_number().over(by_remainder) <= total).cast("bigint")
    return parts.select("label", "n", (F.col("_low") + extra).cast("bigint").alias("quota"))


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    fraction: float | Fraction,
    seed: int,
    names: Sequence[str] = ("train", "valid"),
    split_col: str = "split",
    buckets: int = 4096,
) -> DataFrame:
    """Split rows into two parts with exact per-class quotas (see :func:`class_quotas`).

    Within a class rows are ordered by their portable hash, ties by key; the
    first quota rows go to ``names[0]``, the rest to ``names[1]``.

    Ranking a whole class in one window would put each class in one task.
    Instead rows are spread over hash buckets: the hash is uniform, so the
    buckets are balanced. One counting pass over (class, bucket) gives both
    the class sizes (hence the quotas) and each bucket's offset within its
    class; a row's rank is its bucket offset plus its rank inside the bucket.
    Classes may be many: their quotas and offsets stay in Spark.
    """
    shared_root(df.sparkSession)
    h = portable_hash(seed, key)
    hashed = df.withColumns({"_h": h, "_b": F.floor(h * F.lit(buckets)).cast("int")})
    counted = hashed.groupBy(F.col(label).alias("label"), "_b").agg(F.count("*").alias("_n")).checkpoint()
    quotas = class_quotas(counted.groupBy("label").agg(F.sum("_n").alias("n")), fraction)
    so_far = Window.partitionBy("label").orderBy("_b")
    running = counted.select("label", "_b", (F.sum("_n").over(so_far) - F.col("_n")).alias("_offset"))
    offsets_df = (
        running.join(quotas.withColumnRenamed("label", "_of"), F.col("label").eqNullSafe(F.col("_of")))
        .select(F.col("label").alias("_label"), F.col("_b").alias("_ob"), "_offset", F.col("quota").alias("_quota"))
        .checkpoint()
    )
    if offsets_df.count() <= BROADCAST_ROWS:
        offsets_df = F.broadcast(offsets_df)
    w_row = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked_rows = hashed.withColumn("_r", F.row_number().over(w_row))
    cond = ranked_rows[label].eqNullSafe(offsets_df["_label"]) & (ranked_rows["_b"] == offsets_df["_ob"])
    ranked = ranked_rows.join(offsets_df, cond, "inner").drop("_label", "_ob")
    return ranked.withColumn(
        split_col,
        F.when(F.col("_offset") + F.col("_r") <= F.col("_quota"), F.lit(names[0])).otherwise(
            F.lit(names[1])
        ),
    ).drop("_h", "_b", "_r", "_offset", "_quota")


def head_by_key(df: DataFrame, key: str, n: int = 100) -> DataFrame:
    """The ``n`` rows with the smallest keys: a top-k, not a sort of all rows."""
    return df.orderBy(F.col(key).asc()).limit(n)
