"""Test a model on each period after training it on what came before."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.operators import metrics
from churnlake.operators.tuning import run_concurrently

BACKTEST_COLUMNS = (
    "training_rows bigint, test_rows bigint, churners bigint, majority_accuracy double, "
    "accuracy double, log_loss double, roc_auc double"
)


def backtest(
    rows: DataFrame, period: str, key: str, label: str, fit: Callable[[DataFrame], Transformer], parallelism: int = 4
) -> DataFrame:
    """One row per ``period`` of ``rows`` but the earliest: how well a model of earlier periods predicts it.

    ``fit`` turns training rows into a model that adds ``probability`` and ``prediction``. It gets the
    rows of earlier periods, without those of any ``key`` that is tested, so the model has seen
    neither the future nor the customers. Where these lack a class there is no model, and its
    figures are NULL. ``majority_accuracy`` is that of always predicting the more frequent
    training label, 0 on a tie. ``rows`` are read several times, so they should be stored.
    """
    spark = rows.sparkSession
    positive, negative = F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)

    def test(start) -> tuple:
        tested = rows.where(F.col(period) == F.lit(start))
        known = rows.where(F.col(period) < F.lit(start)).join(tested.select(key).distinct(), key, "left_anti")
        seen, asked = (
            df.agg(F.count("*").alias("n"), positive.alias("pos"), negative.alias("neg")).first() for df in (known, tested)
        )
        majority = asked.pos if seen.pos > seen.neg else asked.neg
        found = {}
        if seen.pos and seen.neg:
            scored = fit(known.where(F.col(label).isNotNull())).transform(tested)
            report = metrics.classification_report(scored, label, "prediction", "probability")
            found = {r.metric: r.value for r in report.collect()}
        figures = (found.get(m) for m in ("accuracy", "log_loss", "roc_auc"))
        return start, seen.n, asked.n, asked.pos, majority / asked.n, *figures

    starts = sorted(r[0] for r in rows.select(period).distinct().collect())
    results = run_concurrently(test, starts[1:], parallelism)
    return spark.createDataFrame(results, f"{period} {rows.schema[period].dataType.simpleString()}, {BACKTEST_COLUMNS}")
