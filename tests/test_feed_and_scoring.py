"""Change-feed, exploration and scoring jobs against the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlake import churn
from churnlake.operators import latest
from churnlake.plans import change_feed as cf
from churnlake.plans import exploration as ex
from churnlake.plans import scoring as sc
from tests.conftest import assert_same_rows, data_dir, duck

SCALES = ["sf0.01", "odd"]

CASES = [
    (cf.latest_service_state, cf.LATEST_SERVICE_STATE_SQL),
    (cf.service_features_of_changes, cf.SERVICE_FEATURES_OF_CHANGES_SQL),
    (cf.apply_service_changes, cf.CURRENT_SERVICE_FEATURES_SQL),
    (cf.current_service_features, cf.CURRENT_SERVICE_FEATURES_SQL),
    (cf.summary_stats_exact, cf.SUMMARY_STATS_EXACT_SQL),
    (cf.feed_arrival_delay, cf.FEED_ARRIVAL_DELAY_SQL),
    (cf.feature_drift_by_month, cf.FEATURE_DRIFT_BY_MONTH_SQL),
    (cf.population_stability_by_month, cf.POPULATION_STABILITY_BY_MONTH_SQL),
    (ex.churn_rate_by_category, ex.CHURN_RATE_BY_CATEGORY_SQL),
    (ex.churn_rate_by_tenure_band, ex.CHURN_RATE_BY_TENURE_BAND_SQL),
    (ex.find_churn_segments, ex.CHURN_SEGMENTS_SQL),
    (ex.feature_correlations, ex.FEATURE_CORRELATIONS_SQL),
    (ex.sample_customers, ex.SAMPLE_CUSTOMERS_SQL),
    (ex.split_train_validation, ex.SPLIT_TRAIN_VALIDATION_SQL),
    (ex.explain_split_sample, ex.EXPLAIN_SPLIT_SAMPLE_SQL),
    (ex.input_example, ex.INPUT_EXAMPLE_SQL),
    (sc.score_fixed_model, sc.SCORE_FIXED_MODEL_SQL),
    (sc.accuracy_of_predictions, sc.ACCURACY_OF_PREDICTIONS_SQL),
    (sc.log_loss_of_predictions, sc.LOG_LOSS_OF_PREDICTIONS_SQL),
    (sc.training_metrics_report, sc.TRAINING_METRICS_REPORT_SQL),
    (sc.score_golden_batch, sc.SCORE_GOLDEN_BATCH_SQL),
    (sc.confusion_counts, sc.CONFUSION_COUNTS_SQL),
    (sc.calibration_bins, sc.CALIBRATION_BINS_SQL),
    (sc.lift_by_decile, sc.LIFT_BY_DECILE_SQL),
    (sc.lookup_coverage, sc.LOOKUP_COVERAGE_SQL),
    (sc.top_risk_customers, sc.TOP_RISK_CUSTOMERS_SQL),
    (sc.validate_fixed_candidate, sc.VALIDATE_FIXED_CANDIDATE_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    got = job(spark, d).collect()
    assert_same_rows(got, duck(d).execute(sql).fetchall())


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_customer_estimate_within_tolerance(spark, scale):
    d = data_dir(scale)
    got = {r.month_start: r for r in cf.approx_distinct_customers_changes(spark, d).collect()}
    exact = duck(d).execute(cf.DISTINCT_CUSTOMERS_BY_MONTH_SQL).fetchall()
    assert len(got) == len(exact)
    for month, records, customers in exact:
        row = got[month.replace(tzinfo=None)]
        assert row.records == records
        assert abs(row.approx_customers - customers) <= 0.05 * customers


def test_drift_shares_of_each_levelled_feature_sum_to_one(spark):
    rows = cf.feature_drift_by_month(spark, data_dir("sf0.001")).where("kind = 'level'").collect()
    totals = {}
    for r in rows:
        key = (r.month_start, r.feature)
        totals[key] = totals.get(key, 0.0) + r.share
    assert totals and all(abs(t - 1.0) < 1e-9 for t in totals.values())


def test_delay_bands_are_nested(spark):
    for r in cf.feed_arrival_delay(spark, data_dir("odd")).collect():
        assert r.deliveries >= r.timed >= r.over_1h >= r.over_1d >= r.over_7d >= 0


def test_stability_index_is_non_negative_and_banded(spark):
    rows = cf.population_stability_by_month(spark, data_dir("sf0.001")).collect()
    features = {r.feature for r in rows}
    assert features == set(churn.SERVICE_FEATURE_COLUMNS)
    for r in rows:
        assert r.psi >= 0
        assert r.shift == ("stable" if r.psi < 0.1 else "moderate" if r.psi < 0.25 else "major")


def test_feature_history_deals_records_before_it_compares_them(spark, capsys):
    """Otherwise a task would keep all rows that it reads in memory."""
    cf.service_features_of_changes(spark, data_dir("sf0.01")).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.rindex("HashAggregate") < plan.rindex("Exchange")


def test_more_records_make_more_tasks_not_larger_ones(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(latest, "TASK_RECORDS", 50, raising=False)
    texts = [F.lit("No").alias(c) for c in churn.SERVICE_COLUMNS if c not in (churn.TENURE, churn.MONTHLY_CHARGES)]
    feed = spark.range(2000).select(
        F.col("id").alias("change_id"),
        F.lit("a").alias(churn.KEY),
        F.timestamp_seconds("id").alias("changed_at"),
        F.timestamp_seconds("id").alias("received_at"),
        F.lit(1).alias(churn.TENURE),
        F.lit(1.0).alias(churn.MONTHLY_CHARGES),
        *texts,
    )
    # Every record is delivered twice.
    feed.union(feed).write.parquet(f"{scratch_dir}/many_records/service_changes.parquet")
    found = cf.service_features_of_changes(spark, f"{scratch_dir}/many_records")
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 2000
    assert max(sizes) < 100
