"""Column profiles: summary statistics with approximate or exact quartiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
QUARTILES = (0.25, 0.5, 0.75)


def _profiled(df: DataFrame, cols: Sequence[str] | None) -> list[T.StructField]:
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    return [
        f
        for f in fields
        if isinstance(f.dataType, NUMERIC_TYPES) or isinstance(f.dataType, T.StringType)
    ]


def _numeric(c: str, dtype: T.DataType):
    col = F.col(f"`{c}`").cast("double")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = F.nanvl(col, F.lit(None).cast("double"))
    return col


def summary_stats(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    exact: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """One row per numeric or text column with count, mean, deviation, range, quartiles.

    Boolean and other columns are skipped. NaN counts as missing. The
    moments, ranges and (approximate) quartiles of every column come from one
    aggregation pass. With ``exact=True`` the quartiles are exact, computed by
    :func:`exact_quantiles` without gathering a column into one task.

    Output columns: column_name, count, mean, stddev (sample; NULL below two
    values), num_min, num_max, text_min, text_max, p25, p50, p75.
    """
    fields = _profiled(df, cols)
    aggs = []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, T.StringType):
            c = F.col(f"`{f.name}`")
            aggs += [F.count(c).alias(f"c{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        else:
            c = _numeric(f.name, f.dataType)
            aggs += [
                F.count(c).alias(f"c{i}"),
                F.avg(c).alias(f"m{i}"),
                F.stddev_samp(c).alias(f"s{i}"),
                F.min(c).alias(f"lo{i}"),
                F.max(c).alias(f"hi{i}"),
            ]
            if not exact:
                aggs.append(F.percentile_approx(c, list(QUARTILES), accuracy).alias(f"q{i}"))
    agg_df = df.agg(*aggs)
    numeric_fields = [f for f in fields if not isinstance(f.dataType, T.StringType)]
    exact_q: dict[str, list] = {}
    if exact and numeric_fields:
        prepared = df.select(*[_numeric(f.name, f.dataType).alias(f.name) for f in numeric_fields])
        exact_q = exact_column_quantiles(prepared, [f.name for f in numeric_fields], QUARTILES)

    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    entries = []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, T.StringType):
            entries.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"c{i}").alias("count"),
                    null_d.alias("mean"),
                    null_d.alias("stddev"),
                    null_d.alias("num_min"),
                    null_d.alias("num_max"),
                    F.col(f"lo{i}").alias("text_min"),
                    F.col(f"hi{i}").alias("text_max"),
                    null_d.alias("p25"),
                    null_d.alias("p50"),
                    null_d.alias("p75"),
                )
            )
        else:
            if exact:
                quarts = [F.lit(q).cast("double") for q in exact_q[f.name]]
            else:
                quarts = [F.col(f"q{i}")[j] for j in range(len(QUARTILES))]
            entries.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"c{i}").alias("count"),
                    F.col(f"m{i}").alias("mean"),
                    F.col(f"s{i}").alias("stddev"),
                    F.col(f"lo{i}").alias("num_min"),
                    F.col(f"hi{i}").alias("num_max"),
                    null_s.alias("text_min"),
                    null_s.alias("text_max"),
                    quarts[0].alias("p25"),
                    quarts[1].alias("p50"),
                    quarts[2].alias("p75"),
                )
            )
    if exact:
        source = df.sparkSession.createDataFrame(agg_df.collect(), schema=agg_df.schema)
    else:
        source = agg_df
    return source.select(F.inline(F.array(*entries)))


def exact_quantiles(
    df: DataFrame, col: str, quantiles: Sequence[float], buckets: int = 1024
) -> list[float | None]:
    """Exact lower quantiles of one column (see :func:`exact_column_quantiles`)."""
    return exact_column_quantiles(df, [col], quantiles, buckets)[col]


def exact_column_quantiles(
    df: DataFrame, cols: Sequence[str], quantiles: Sequence[float], buckets: int = 1024
) -> dict[str, list[float | None]]:
    """Exact lower quantiles: for each q, the smallest v with #(x <= v) >= q * n.

    A distributed selection over the columns' distinct values, in four jobs
    whatever the number of columns:

    1. distinct (column, value) counts, combined on the map side (one scan);
    2. approximate quantile boundaries per column split the distinct values
       into ordered buckets;
    3. exact counts per (column, bucket) locate the bucket holding each target
       rank;
    4. a running count inside only those buckets finds the values.

    Memory per task is bounded by one bucket, never by a column. NULL and NaN
    are ignored; a column without values gives NULLs.
    """
    cols = list(cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols])
    values = df.select(F.inline(pairs)).where(F.col("v").isNotNull() & ~F.isnan("v"))
    freq = values.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        probs = [j / buckets for j in range(1, buckets)]
        bounds = {
            r["c"]: r["b"]
            for r in freq.groupBy("c").agg(F.percentile_approx("v", probs, 10 * buckets).alias("b")).collect()
        }
        parts = []
        for c in cols:
            inner = sorted({b for b in (bounds.get(c) or []) if b is not None and math.isfinite(b)})
            splits = [-math.inf, *(inner or [0.0]), math.inf]
            parts.append(
                Bucketizer(splits=splits, inputCol="v", outputCol="bucket", handleInvalid="keep").transform(
                    freq.where(F.col("c") == c)
                )
            )
        bucketed = parts[0]
        for part in parts[1:]:
            bucketed = bucketed.unionByName(part)
        per_bucket: dict[str, list[tuple[int, int]]] = {c: [] for c in cols}
        for r in bucketed.groupBy("c", "bucket").agg(F.sum("n").alias("n")).collect():
            per_bucket[r["c"]].append((int(r["bucket"]), int(r["n"])))
        targets: dict[str, list[tuple[int, int] | None]] = {}
        for c in cols:
            counts = sorted(per_bucket[c])
            total = sum(n for _, n in counts)
            found: list[tuple[int, int] | None] = []
            for q in quantiles:
                if total == 0:
                    found.append(None)
                    continue
                rank = min(max(1, math.ceil(q * total)), total)
                before = 0
                for b, n in counts:
                    if before + n >= rank:
                        found.append((b, rank - before))
                        break
                    before += n
            targets[c] = found
        wanted = {(c, t[0]) for c in cols for t in targets[c] if t is not None}
        if not wanted:
            return {c: [None for _ in quantiles] for c in cols}
        keep = F.lit(False)
        for c, b in wanted:
            keep = keep | ((F.col("c") == c) & (F.col("bucket") == float(b)))
        w = Window.partitionBy("c", "bucket").orderBy("v").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running = bucketed.where(keep).withColumn("cum", F.sum("n").over(w))
        aggs = []
        for c in cols:
            for i, t in enumerate(targets[c]):
                if t is None:
                    continue
                b, local = t
                hit = (F.col("c") == c) & (F.col("bucket") == float(b)) & (F.col("cum") >= local)
                aggs.append(F.min(F.when(hit, F.col("v"))).alias(f"{len(aggs)}"))
        picked = running.agg(*aggs).collect()[0]
        out: dict[str, list[float | None]] = {}
        k = 0
        for c in cols:
            vals: list[float | None] = []
            for t in targets[c]:
                if t is None:
                    vals.append(None)
                else:
                    vals.append(picked[k])
                    k += 1
            out[c] = vals
        return out
    finally:
        freq.unpersist()
