"""Keep a live feature table current from a stream of change records.

Each micro-batch is cleaned and reduced to one candidate row per customer
(its latest record in the batch, redeliveries collapsed), then merged into
the live table keeping, per customer, the row with the latest
``(changed_at, change_id)``. That merge is idempotent and order-free: a
replayed batch after a restart, a redelivered record or a late record can
never overwrite a newer row. Progress is kept in the streaming checkpoint,
so a restarted query resumes from the last committed batch.

The live table is bucketed by a hash of the key, and a batch rewrites only
the buckets it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.operators.latest import latest_per_key
from churnlake.sources.feature_store import FeatureTable, upsert_latest


def upsert_stream(
    spark: SparkSession,
    changes: DataFrame,
    table: FeatureTable,
    key: str,
    order: list[str],
    prepare: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts ``prepare``-d change records into ``table``.

    ``prepare`` turns raw records into table rows (cleaning, features).
    ``available_now`` processes what is there and stops; otherwise the
    query runs until stopped.
    """

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col(key).isNotNull())
        latest = latest_per_key(rows, key, order)
        upsert_latest(spark, table, prepare(latest), order)

    writer = changes.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
