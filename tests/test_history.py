"""History, point-in-time rows, survival, reconciliation, delays and saved models against SQL and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlake.plans import history as hs
from churnlake.plans import scoring as sc
from tests.conftest import assert_same_rows, data_dir, duck
from tests.test_plans import plan_text

JOBS = [
    (hs.service_history, hs.SERVICE_HISTORY_SQL),
    (hs.point_in_time_training_set, hs.POINT_IN_TIME_TRAINING_SET_SQL),
    (hs.churn_survival_curves, hs.CHURN_SURVIVAL_CURVES_SQL),
    (hs.reconcile_extract_with_feed, hs.RECONCILE_EXTRACT_WITH_FEED_SQL),
    (hs.build_service_trend_features, hs.BUILD_SERVICE_TREND_FEATURES_SQL),
    (hs.request_arrival_delay, hs.REQUEST_ARRIVAL_DELAY_SQL),
    (sc.score_customers_from_saved_model, sc.SCORE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, scale, job, sql):
    found = job(spark, data_dir(scale))
    expected = duck(data_dir(scale)).execute(sql)
    assert found.columns == [c[0] for c in expected.description]
    assert_same_rows(found.collect(), expected.fetchall())


def test_periods_continue_over_days_and_reopen(spark):
    """Made-up records: a state that holds over days, one that returns, and a tie in time."""
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    rows = [(1, at(1), "No"), (2, at(3), "No"), (3, at(3, 5), "Yes"), (4, at(9), "DSL"), (5, at(9), "No"), (6, at(10), "No")]
    changes = spark.createDataFrame(rows, "change_id bigint, changed_at timestamp, InternetService string")
    others = {c: F.lit(None).cast("string") for c in hs.STATE_COLUMNS if c != "InternetService"}
    periods = hs.service_periods(changes.withColumns({"customerID": F.lit("c"), **others})).orderBy("valid_from")
    found = [(r.valid_from, r.valid_to, r.records, r.InternetService) for r in periods.collect()]
    assert found == [(at(1), at(3, 5), 2, "No"), (at(3, 5), at(9), 1, "Yes"), (at(9), None, 2, "No")]


def test_redeliveries_need_no_shuffle_and_change_nothing(spark, scratch_dir):
    """The feed with made-up redeliveries, some long after, and records without a customer."""
    for table in ("customer_extract", "score_requests"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").write.parquet(f"{scratch_dir}/again/{table}.parquet")
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/service_changes.parquet")
    late = F.col("received_at") + F.expr("make_dt_interval(change_id % 200)")
    unknown = feed.limit(50).withColumns({"customerID": F.lit(None).cast("string"), "change_id": -F.col("change_id")})
    more = feed.union(feed.withColumn("received_at", late)).union(unknown)
    more.write.parquet(f"{scratch_dir}/again/service_changes.parquet")
    found = hs.point_in_time_training_set(spark, f"{scratch_dir}/again")
    expected = hs.point_in_time_training_set(spark, data_dir("sf0.001"))
    assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    # Records are shuffled once, by customer.
    assert "hashpartitioning(change_id" not in plan_text(found)


@pytest.mark.parametrize("most", [100, 2])
def test_records_are_dealt_into_tasks_of_bounded_size(spark, monkeypatch, most):
    from churnlake.operators import latest

    monkeypatch.setattr(latest, "TASK_RECORDS", most)
    rows = spark.range(40).select((F.col("id") % 5).alias("a"), (F.col("id") % 2).alias("b"))
    dealt = latest.deal_records(rows, "a", "b", among=spark.range(30))
    tasks = dealt.withColumn("task", F.spark_partition_id()).distinct()
    assert tasks.count() == rows.distinct().count() == 10
    assert most == 100 or dealt.rdd.getNumPartitions() == 16


def test_no_rows_without_a_saved_model(spark, scratch_dir):
    """Two made-up columns of customers and an address where nothing was saved."""
    customers = spark.createDataFrame([("a", 1)], "customerID string, Churn int")
    found = sc.score_from_bundle(spark, f"{scratch_dir}/nothing", customers)
    assert found.columns == ["customerID", "Churn", "probability", "prediction"] and found.count() == 0


def test_only_busy_customers_are_followed_in_parts(spark):
    """One customer has a third of the records; those of any other stay together, and all periods are right."""
    from itertools import groupby

    from churnlake.operators.latest import with_part

    others = {c: F.lit(None).cast("string") for c in hs.STATE_COLUMNS if c != "Contract"}
    number = F.col("change_id")
    changes = spark.range(9000).select(
        F.col("id").alias("change_id"),
        F.when(F.col("id") % 3 == 0, "busy").otherwise(F.concat(F.lit("c"), F.col("id") % 2500)).alias("customerID"),
        F.timestamp_seconds(number * 601 % 400_000).alias("changed_at"),
        (F.hash(number) % 2).alias("Contract"),
    ).withColumns(others)
    parts = with_part(changes, "customerID", hs.day_number("changed_at"))
    held = {r.customerID: r.n for r in parts.groupBy("customerID").agg(F.count_distinct("part").alias("n")).collect()}
    assert held.pop("busy") == 5
    assert sum(n == 0 for n in held.values()) > 1000

    rows = sorted((r.customerID, r.changed_at, r.change_id, r.Contract) for r in changes.collect())
    wanted = []
    for customer, own in groupby(rows, lambda r: r[0]):
        counted = list({r[1]: r for r in own}.values())
        periods = [(start, len(list(group))) for start, group in _runs(counted)]
        ends = [start for start, _ in periods[1:]] + [None]
        wanted += [(customer, start, end, n) for (start, n), end in zip(periods, ends)]
    got = hs.service_periods(changes).select("customerID", "valid_from", "valid_to", "records").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == wanted


def _runs(records):
    """Neighbouring records with equal contracts, with the time of the first."""
    from itertools import groupby

    for _, group in groupby(records, lambda r: r[3]):
        group = list(group)
        yield group[0][1], group
