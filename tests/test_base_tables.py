"""Base tables, quarantine and profiles against the reference SQL."""

from __future__ import annotations

import pytest

from churnlake.plans import base_tables as bt
from tests.conftest import assert_same_rows, data_dir, duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job, sql",
    [
        (bt.extract_quarantine, bt.EXTRACT_QUARANTINE_SQL),
        (bt.extract_null_profile, bt.EXTRACT_NULL_PROFILE_SQL),
        (bt.categorical_value_counts, bt.CATEGORICAL_VALUE_COUNTS_SQL),
        (bt.ingest_customer_extract, bt.CLEANED_CUSTOMERS_SQL),
        (bt.build_service_feature_table, bt.SERVICE_FEATURES_SQL),
        (bt.build_demographic_service, bt.ENRICHED_CUSTOMERS_SQL),
        (bt.build_training_set_by_lookup, bt.ENRICHED_CUSTOMERS_SQL),
        (bt.profile_base_tables, bt.PROFILE_BASE_TABLES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    got = job(spark, d).collect()
    assert_same_rows(got, duck(d).execute(sql).fetchall())


def test_enriched_projection_equals_table_join(spark):
    d = data_dir("sf0.01")
    lazy = bt.enriched_customers(spark, d).collect()
    assert_same_rows(lazy, duck(d).execute(bt.ENRICHED_CUSTOMERS_SQL).fetchall())


def test_quarantine_and_ingest_partition_the_keys(spark):
    d = data_dir("odd")
    loaded = {r.customerID for r in bt.ingest_customer_extract(spark, d).collect()}
    rejected = {r.customerID for r in bt.extract_quarantine(spark, d).collect()}
    con = duck(d)
    all_keys = {r[0] for r in con.execute("SELECT DISTINCT customerID FROM customer_extract").fetchall()}
    assert loaded.isdisjoint(rejected)
    assert loaded | rejected == all_keys


def test_describe_feature_table(spark):
    rows = bt.describe_service_feature_table(spark, data_dir("sf0.001")).collect()
    assert [r.column_name for r in rows][:3] == ["customerID", "tenure", "PhoneService"]
    assert len(rows) == 18
    assert [r.is_primary_key for r in rows] == [True] + [False] * 17
    types = {r.column_name: r.data_type for r in rows}
    assert types["Contract"] == "int" and types["PhoneService"] == "boolean"
    assert types["AvgPriceIncrease"] == "double"
