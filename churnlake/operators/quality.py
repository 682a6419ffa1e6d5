"""Data-quality operators over raw tables: gaps, value spellings and key conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.functions.cleaning import blank_text


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: row count, NULLs, blank strings and NaN doubles.

    One aggregation pass computes every count, then the single wide row is
    unpivoted into one row per column (in table order).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        names.append(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(blank_text(c)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("pos"),
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"b{i}").alias("blanks"),
                F.col(f"x{i}").alias("nans"),
            )
            for i, name in enumerate(names)
        ]
    )
    return (
        wide.select(F.col("_rows").alias("rows"), F.inline(entries))
        .select("column_name", "rows", "nulls", "blanks", "nans")
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values and their row counts for each of ``cols``.

    Values compare exactly and NULL is a value of its own. The columns are
    unpivoted into (column_name, value) pairs and counted in one aggregation,
    which combines on the map side before the shuffle.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols
        ]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def key_consistency(df: DataFrame, key: str) -> DataFrame:
    """Group raw rows by key and tell whether the key's rows all agree.

    Returns one row per key (NULL included): ``rows`` raw rows, ``distinct_rows``
    different rows among them (NULL equals NULL, NaN equals NaN), and
    ``_row``, the key's row when it has exactly one distinct row.

    The input is hash-partitioned by key once; both aggregations then run in
    that partitioning, so there is a single shuffle.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    per_row = (
        df.repartition(F.col(key))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return per_row.groupBy(key).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.first(F.struct(*others)).alias("_row"),
    )


def quarantined_keys(consistency: DataFrame, key: str) -> DataFrame:
    """Keys that cannot be loaded: NULL, or with rows that disagree."""
    return consistency.where(
        F.col(key).isNull() | (F.col("distinct_rows") > 1)
    ).select(
        key,
        "rows",
        "distinct_rows",
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .otherwise(F.lit("conflicting_rows"))
        .alias("reason"),
    )


def loadable_rows(consistency: DataFrame, key: str) -> DataFrame:
    """One row per valid key: not NULL and all of its raw rows identical."""
    return consistency.where(
        F.col(key).isNotNull() & (F.col("distinct_rows") == 1)
    ).select(key, "_row.*")
