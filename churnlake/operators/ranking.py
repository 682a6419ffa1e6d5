"""Exact global positions of rows in a total order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Number rows 1..n in the given total order (make it total with a unique key).

    The frame is range-partitioned and sorted by Spark (the range sample
    covers the whole sort key, so a heavily repeated leading value is split
    across partitions), tagged with ``monotonically_increasing_id`` and
    checkpointed so that the partition layout is fixed. Row counts per
    partition become offsets (one small row per partition), and a row's
    position is its partition's offset plus its index inside the partition.
    """
    spark = df.sparkSession
    from churnlake.session import shared_root

    shared_root(spark)
    tagged = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    counts = sorted(
        (r["_p"], r["_n"])
        for r in tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], 0
    for p, n in counts:
        offsets.append((p, running))
        running += n
    if not offsets:
        return tagged.drop("_id").withColumn(position_col, F.lit(None).cast("bigint")).limit(0)
    offsets_df = spark.createDataFrame(offsets, "_p long, _offset long")
    mask = F.lit((1 << _ROW_BITS) - 1)
    return (
        tagged.withColumn("_p", part)
        .join(F.broadcast(offsets_df), "_p")
        .withColumn(position_col, F.col("_offset") + F.col("_id").bitwiseAND(mask) + F.lit(1))
        .drop("_p", "_offset", "_id")
    )
