"""Looking up the record before each one, for keys with any number of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, key: str, order: Sequence[str], value: str, name: str, span: str = "hour") -> DataFrame:
    """Add as ``name`` the ``value`` of the key's record just before, by ``order``; NULL for the first.

    ``order`` starts with a timestamp and is unique within a key, and ``value`` is never
    NULL. Records are put in order per ``span`` of time, so that a key with a large share of
    all records is spread over many tasks. The first record of a span takes the last value of
    the key's span before; that needs one row per key and span.
    """
    spans = rows.withColumn("_span", F.date_trunc(span, order[0]))
    within = Window.partitionBy(key, "_span").orderBy(*order)
    inner = spans.withColumn("_inner", F.lag(value).over(within))
    last = spans.groupBy(key, "_span").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    before = last.select(
        F.col(key).alias("_key"),
        F.col("_span").alias("_of"),
        F.lag("_last").over(Window.partitionBy(key).orderBy("_span")).alias("_before"),
    ).where("_before IS NOT NULL")
    found = inner.join(before, (F.col(key) == F.col("_key")) & (F.col("_span") == F.col("_of")), "left")
    return found.withColumn(name, F.coalesce("_inner", "_before")).select(*rows.columns, name)
