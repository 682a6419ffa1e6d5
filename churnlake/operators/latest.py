"""Latest record per key from a change feed, keys that hold a large share of it, and dealing its records out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all records is dealt over several tasks.
BUSY_SHARE = 0.001
#: Records that a task gets at most, on average, where it keeps them all in memory.
TASK_RECORDS = 250_000


def deal_records(rows: DataFrame, *keys: str, among: DataFrame | None = None) -> DataFrame:
    """Bring rows that are equal in ``keys`` together, in tasks whose size doesn't grow with the number of records.

    The session's number of shuffle partitions stays where it is enough. The records are counted
    in ``among``, if given, which saves computing ``rows`` for it.
    """
    needed = 1 + (rows if among is None else among).count() // TASK_RECORDS
    enough = needed <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(*keys) if enough else rows.repartition(needed, *keys)


def with_part(rows: DataFrame, key: str, part: Column, among: DataFrame | None = None) -> DataFrame:
    """Add ``part`` for keys that hold a large share of the records, and NULL for all others.

    Grouping by key and part then needs no task that holds all records of a busy key, while
    any other key stays whole. Some other keys may get parts too. Busy keys are
    looked for in ``among``, by default ``rows``.
    """
    keys = (rows if among is None else among).select(key).where(F.col(key).isNotNull())
    busy = keys.freqItems([key], BUSY_SHARE).select(F.explode(f"{key}_freqItems").alias(key), F.lit(True).alias("_busy"))
    return rows.join(F.broadcast(busy), key, "left").withColumn("part", F.when(F.col("_busy"), part)).drop("_busy")


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Each key's record with the greatest ``order`` tuple; NULL keys are dropped.

    Implemented as one aggregation of ``max(struct(order..., rest...))``. The
    aggregation combines partially on the map side, so a key holding a large
    share of the feed contributes one row per input partition to the shuffle
    instead of all of its records. Arrival order never matters, and exact
    redeliveries collapse because they are equal structs.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_rec")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_rec"))
        .select(key, "_rec.*")
    )
