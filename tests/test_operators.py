"""Edge cases of the operators on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnlake import churn
from churnlake.functions import cleaning
from churnlake.functions.features import add_service_features, service_features
from churnlake.functions.hashing import portable_hash
from churnlake.operators.joins import Lookup, TrainingSetSpec, enrich_inner, feature_lookup, left_lookup
from churnlake.operators.latest import latest_per_key
from churnlake.operators.profile import exact_quantiles, summary_stats
from churnlake.operators.quality import key_consistency, loadable_rows, quarantined_keys
from churnlake.operators.ranking import global_positions
from churnlake.operators.sampling import stratified_split
from churnlake.sources import catalog
from churnlake.sources.feature_store import (
    create_feature_table,
    describe_keys,
    get_feature_table,
    upsert,
    upsert_latest,
)
from tests.test_properties import quotas_of


def test_flag_rules(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "x int")
    assert [r[0] for r in df.select(cleaning.flag_to_boolean("x")).collect()] == [True, False, False, None]
    t = spark.createDataFrame([("Yes",), ("No",), ("yes",), (None,), ("Yes ",)], "x string")
    assert [r[0] for r in t.select(cleaning.text_to_boolean("x")).collect()] == [True, False, False, None, False]
    assert [r[0] for r in t.select(cleaning.label_encode("x")).collect()] == [1, 0, 0, 0, 0]


def test_contract_months(spark):
    df = spark.createDataFrame(
        [("Month-to-month",), ("One year",), ("Two year",), ("Weekly",), (None,), ("one year",)], "x string"
    )
    got = [r[0] for r in df.select(cleaning.category_to_number("x", churn.CONTRACT_MONTHS)).collect()]
    assert got == [1, 12, 24, None, None, None]


def test_parse_decimal(spark):
    values = ["12.5", " 1.5 ", " ", "", "abc", None, "1,204.50", "NaN", "#VALUE!", "n/a", "-3", "+4.25", " 7"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(cleaning.parse_decimal("x")).collect()]
    assert got == [12.5, 1.5, None, None, None, None, None, None, None, None, -3.0, 4.25, None]


def test_service_feature_edge_cases(spark):
    services = churn.OPTIONAL_SERVICES
    rows = [
        (10, 50.0, 450.0, ["Yes"] * 6, 6, 5.0),
        (4, 20.0, 100.0, ["No"] * 6, 0, -5.0),
        (0, 70.0, None, ["Yes", "Yes", None, None, None, None], 2, 0.0),
        (5, 30.0, None, ["No internet service"] * 6, 0, 30.0),
        (None, 30.0, 90.0, [None] * 6, 0, 0.0),
        (3, None, 90.0, ["Yes"] + ["yes"] * 5, 1, None),
    ]
    schema = "customerID string, tenure int, MonthlyCharges double, TotalCharges double, " + ", ".join(
        f"{s} string" for s in services
    )
    data = [(f"k{i}", t, m, tc, *sv) for i, (t, m, tc, sv, _, _) in enumerate(rows)]
    out = add_service_features(spark.createDataFrame(data, schema)).orderBy("customerID").collect()
    for r, (_, _, _, _, n, delta) in zip(out, rows):
        assert r.NumOptionalServices == n
        if delta is None:
            assert r.AvgPriceIncrease is None
        else:
            assert r.AvgPriceIncrease == pytest.approx(delta)


def test_service_features_drops_demographics(spark):
    df = spark.createDataFrame(
        [("a", "Male", True, True, False, 1, 1, 10.0, "5", *["No"] * 6)],
        "customerID string, gender string, SeniorCitizen boolean, Partner boolean, Dependents boolean, "
        "Churn int, tenure int, MonthlyCharges double, TotalCharges string, "
        + ", ".join(f"{s} string" for s in churn.OPTIONAL_SERVICES),
    ).withColumn("TotalCharges", F.col("TotalCharges").cast("double"))
    cols = service_features(df).columns
    assert "gender" not in cols and "Churn" not in cols and "NumOptionalServices" in cols


def test_inner_join_and_lookup(spark):
    base = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, x int")
    feats = spark.createDataFrame([("a", 10.0), ("c", 30.0)], "k string, f double")
    assert [r.k for r in enrich_inner(base, feats, ["k"]).collect()] == ["a"]
    looked = {r.x: r.f for r in left_lookup(base, feats, ["k"]).collect()}
    assert looked == {1: 10.0, 2: None, 3: None}


def test_lookup_rejects_name_clash(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS ops_test")
    spark.createDataFrame([("a", 1.0)], "k string, x double").write.mode("overwrite").saveAsTable("ops_test.feats")
    base = spark.createDataFrame([("a", 1)], "k string, x int")
    with pytest.raises(ValueError):
        feature_lookup(spark, base, [Lookup("ops_test.feats", ("k",))])
    spec = TrainingSetSpec((Lookup("ops_test.feats", ("k",), ("x",)),), "y", ("k",))
    assert TrainingSetSpec.from_json(spec.to_json()) == spec


def test_key_consistency(spark):
    rows = [("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 5), ("c", None), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v int")
    cons = key_consistency(df, "k")
    good = sorted((r.k, r.v) for r in loadable_rows(cons, "k").collect())
    assert good == [("a", 1), ("c", None)]
    bad = {r.k: (r.rows, r.distinct_rows, r.reason) for r in quarantined_keys(cons, "k").collect()}
    assert bad == {"b": (2, 2, "conflicting_rows"), None: (1, 1, "null_key")}


def test_upsert_merge_and_rejection(spark):
    catalog.create_database(spark, "upsert_test")
    catalog.drop_table(spark, "upsert_test.t")
    schema = spark.createDataFrame([], "k string, v int").schema
    t = create_feature_table(spark, "upsert_test.t", "k", schema, "test table")
    upsert(spark, t, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    upsert(spark, t, spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"))
    assert sorted(spark.table("upsert_test.t").collect()) == [("a", 1), ("b", 3), ("c", 4)]
    for bad in ([("d", 1), ("d", 2)], [(None, 1)]):
        with pytest.raises(ValueError):
            upsert(spark, t, spark.createDataFrame(bad, "k string, v int"))
    assert sorted(spark.table("upsert_test.t").collect()) == [("a", 1), ("b", 3), ("c", 4)]
    upsert(spark, t, spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"))
    assert sorted(spark.table("upsert_test.t").collect()) == [("a", 1), ("b", 3), ("c", 4)]
    assert describe_keys(spark, "UPSERT_TEST.T") == ["k"]
    assert get_feature_table(spark, "upsert_test.t").description == "test table"


def test_upsert_latest_never_moves_backwards(spark):
    catalog.create_database(spark, "upsert_test")
    catalog.drop_table(spark, "upsert_test.live")
    schema = spark.createDataFrame([], "k string, ts int, id int, v string").schema
    t = create_feature_table(spark, "upsert_test.live", "k", schema, "", key_buckets=4)

    def mk(rows):
        return spark.createDataFrame(rows, "k string, ts int, id int, v string")

    upsert_latest(spark, t, mk([("a", 5, 1, "new"), ("b", 1, 2, "b1")]), ["ts", "id"])
    upsert_latest(spark, t, mk([("a", 3, 9, "old"), ("b", 1, 3, "b2"), (None, 9, 9, "x")]), ["ts", "id"])
    upsert_latest(spark, t, mk([("a", 3, 9, "old")]), ["ts", "id"])
    got = sorted((r.k, r.v) for r in t.read(spark).collect())
    assert got == [("a", "new"), ("b", "b2")]


def test_latest_per_key_ties_and_copies(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, "x"), ("a", 2, 5, "y"), ("a", 2, 7, "z"), ("a", 2, 7, "z"), (None, 9, 1, "n")],
        "k string, ts int, id int, v string",
    )
    got = latest_per_key(df, "k", ["ts", "id"]).collect()
    assert [(r.k, r.v) for r in got] == [("a", "z")]


def test_class_quotas_and_split(spark):
    assert quotas_of(spark, {0: 70, 1: 30}, 0.9) == {0: 63, 1: 27}
    assert quotas_of(spark, {0: 5, 1: 5}, 0.5) == {0: 3, 1: 2}
    rows = [(f"c{i:03d}", 1 if i < 30 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, y int")
    a = stratified_split(df, "y", "k", 0.9, 11).collect()
    b = stratified_split(df.repartition(7), "y", "k", 0.9, 11, buckets=3).collect()
    count = {(r.y, r.split): 0 for r in a}
    for r in a:
        count[(r.y, r.split)] += 1
    assert count == {(0, "train"): 63, (1, "train"): 27, (0, "valid"): 7, (1, "valid"): 3}
    assert sorted(a) == sorted(b)


def test_portable_hash_is_uniform_in_unit_interval(spark):
    df = spark.range(2000).select(portable_hash(3, F.col("id").cast("string")).alias("h"))
    row = df.agg(F.min("h"), F.max("h"), F.avg("h")).collect()[0]
    assert 0 <= row[0] and row[1] < 1 and abs(row[2] - 0.5) < 0.05


def test_exact_quantiles_and_summary(spark):
    df = spark.createDataFrame([(None if x is None else float(x),) for x in [5, 1, 3, 2, 4, 2, None, float("nan")]], "v double")
    assert exact_quantiles(df, "v", [0.25, 0.5, 0.75], buckets=2) == [2.0, 2.0, 4.0]
    assert exact_quantiles(df.where("v > 100"), "v", [0.5]) == [None]
    s = summary_stats(df, exact=True).collect()[0]
    assert s["count"] == 6 and s["num_min"] == 1.0 and s["p50"] == 2.0
    one = spark.createDataFrame([(1,)], "v int")
    assert summary_stats(one).collect()[0]["stddev"] is None


def test_global_positions_split_hot_values(spark):
    df = spark.createDataFrame([(f"k{i:03d}", 0.5 if i % 3 else float(i)) for i in range(300)], "k string, p double")
    ranked = global_positions(df.repartition(5), [F.col("p").desc(), F.col("k").asc()])
    got = [r.k for r in ranked.orderBy("position").collect()]
    want = [k for k, _ in sorted(((r.k, r.p) for r in df.collect()), key=lambda t: (-t[1], t[0]))]
    assert got == want
    assert sorted(r.position for r in ranked.collect()) == list(range(1, 301))


def test_final_newline_is_neither_number_nor_blank(spark):
    df = spark.createDataFrame([("12.5\n",), ("12.5",), ("\n",), (" ",)], "x string")
    rows = df.select(cleaning.parse_decimal("x"), cleaning.blank_text("x")).collect()
    assert [tuple(r) for r in rows] == [(None, False), (12.5, False), (None, False), (None, True)]


def test_split_with_as_many_classes_as_rows(spark):
    """Classes of one and two rows: each of 100,000 gets its exact quota."""
    df = spark.range(150_000).selectExpr("concat('k', id) AS k", "int(id % 100000) AS y")
    parts = stratified_split(df, "y", "k", 0.5, 3).groupBy("y").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "train").alias("a"))
    found = parts.groupBy("n", "a").count().collect()
    # Two rows share evenly; of single rows, the smaller labels fill the total.
    assert sorted(map(tuple, found)) == [(1, 0, 25_000), (1, 1, 25_000), (2, 1, 50_000)]


def test_many_categories_become_sparse_vectors(spark):
    from pyspark.ml.classification import LogisticRegression

    from churnlake.operators.categories import CategoryEncoder, CategoryEncoderModel

    n = 100_000
    code = F.format_string("code %06d", F.col("id"))
    rows = spark.range(n).select("id", code.alias("code"), F.when(F.col("id") % 3 > 0, F.lit("x")).alias("a b.c"))
    model = CategoryEncoder(inputCols=["code", "a b.c"], outputCol="v").fit(rows)
    path = f"{model.getOrDefault('vocabulary')}-model"
    model.save(path)
    model = CategoryEncoderModel.load(path)
    encoded = model.transform(rows)
    assert encoded.columns == ["id", "code", "a b.c", "v"]
    # "a b.c" comes first, with the empty string for NULL; then the codes.
    for r in encoded.where("id IN (0, 7, 99999)").collect():
        assert (r.v.size, list(r.v.indices), list(r.v.values)) == (n + 2, [int(r.id % 3 > 0), r.id + 2], [1.0, 1.0])
    assert encoded.select("id").distinct().count() == n
    new = spark.createDataFrame([("unseen", "x"), ("code 000001", "unseen"), (None, "unseen")], "code string, `a b.c` string")
    assert [list(r.v.indices) for r in model.transform(new).orderBy("code").collect()] == [[], [3], [1]]
    labelled = encoded.withColumn("label", (F.col("id") % 3 > 0).cast("double"))
    fitted = LogisticRegression(featuresCol="v", maxIter=5).fit(labelled)
    assert fitted.transform(labelled).where("prediction = label").count() == n
