"""Raise an alert when a change record turns a customer's prediction to churn.

Whether a record raises an alert depends on the one before it, and records may arrive
in any order. So every scored record is kept, filed by a hash of its customer. A
micro-batch adds its records to the buckets that it touches and derives the alerts of
those buckets anew: a late record may raise an alert, change the one after it, or
withdraw it. Records count once by their id, so a batch that runs again after a stop changes
nothing, and the result is that of the complete feed for any order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.operators.sequence import with_previous
from churnlake.sources.catalog import replace_rows
from churnlake.sources.feature_store import BUCKET_COLUMN, FeatureTable

ALERT_COLUMNS = ["change_id", "customerID", "changed_at", "probability", "previous_probability"]


def update_alerts(
    spark: SparkSession,
    batch: DataFrame,
    scored: FeatureTable,
    alerts: FeatureTable,
    key: str,
    order: Sequence[str],
    threshold: float = 0.5,
) -> None:
    """Add the ``batch`` of scored records to ``scored``, and bring the ``alerts`` of its buckets up to date."""
    columns = spark.table(scored.name).columns
    new = scored.with_bucket(batch.where(F.col(key).isNotNull() & F.col("probability").isNotNull())).select(*columns)
    new = new.checkpoint()
    buckets = [r[0] for r in new.select(BUCKET_COLUMN).distinct().collect()]
    if not buckets:
        return
    touched = F.col(BUCKET_COLUMN).isin(buckets)
    together = spark.table(scored.name).where(touched).unionByName(new)
    # Copies of a record agree in all of these columns; no key gathers in one task.
    records = together.dropDuplicates([BUCKET_COLUMN, key, *order])
    replace_rows(spark, records.hint("rebalance", BUCKET_COLUMN), scored.name)

    current = spark.table(scored.name).where(touched)
    ordered = with_previous(current, key, order, "probability", "previous_probability")
    turned = (F.col("probability") > threshold) & (F.coalesce("previous_probability", F.lit(0.0)) <= threshold)
    replace_rows(spark, ordered.where(turned).hint("rebalance", BUCKET_COLUMN), alerts.name, partitions=buckets)


def alert_stream(
    spark: SparkSession,
    changes: DataFrame,
    scored: FeatureTable,
    alerts: FeatureTable,
    key: str,
    order: Sequence[str],
    score: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that keeps ``alerts`` current with the stream ``changes``.

    ``score`` adds ``probability`` to raw records. ``order`` is the time and the id of a
    record. ``available_now`` processes what is there and stops; otherwise the query runs
    until stopped.
    """

    def add(batch: DataFrame, epoch_id: int) -> None:
        update_alerts(spark, score(batch), scored, alerts, key, order)

    writer = changes.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
