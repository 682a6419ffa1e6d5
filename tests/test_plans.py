"""Shapes of physical plans that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

from churnlake.plans import change_feed as cf
from churnlake.plans import scoring as sc
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_latest_state_combines_on_the_map_side(spark):
    text = plan_text(cf.latest_service_state(spark, data_dir("sf0.001")))
    assert "partial_max" in text
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1


def test_golden_scoring_reads_only_needed_golden_columns(spark):
    text = plan_text(sc.score_golden_batch(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<customerID:string,Churn:int>" in text


def test_monthly_estimate_uses_a_sketch(spark):
    text = plan_text(cf.approx_distinct_customers_changes(spark, data_dir("sf0.001")))
    assert "approx_count_distinct" in text
    assert "customerID" in text and "ReadSchema: struct<customerID:string,changed_at:timestamp>" in text


def test_arrival_delay_reads_two_columns_in_one_aggregation(spark):
    text = plan_text(cf.feed_arrival_delay(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<changed_at:timestamp,received_at:timestamp>" in text
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1


def test_drift_expands_all_features_in_one_pass(spark):
    text = plan_text(cf.feature_drift_by_month(spark, data_dir("sf0.001")))
    assert len(re.findall(r"^\(\d+\) Generate", text, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "partial_stddev_samp" in text


def test_feed_deduplication_is_hash_aggregated(spark):
    text = plan_text(cf.service_features_of_changes(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in text
    assert "partial_first" not in text
    assert "received_at" not in text.split("ReadSchema:")[1].splitlines()[0]
