"""Summaries of a stream that are kept per batch and merged when read.

A summary that can be merged, such as a count or a quantile sketch, never needs earlier
records again. Each micro-batch writes its own partition of summaries; one that
runs again after a stop replaces it, so no record counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.streaming.request_scoring import BATCH_COLUMN


def summarize_stream(
    records: DataFrame, record_id: str, summarize: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str
) -> StreamingQuery:
    """Write ``summarize`` of each batch of ``records`` to ``sink``, a table partitioned by batch.

    Redelivered records, by ``record_id``, count once; their ids are kept in the
    checkpoint. The query takes what is there, then stops.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = summarize(batch).withColumn(BATCH_COLUMN, F.lit(epoch_id).cast("bigint"))
        out.write.option("partitionOverwriteMode", "dynamic").insertInto(sink, overwrite=True)

    distinct = records.dropDuplicates([record_id])
    writer = distinct.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
