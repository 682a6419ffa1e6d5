"""Preprocessing stages, boosted trees, search, bundles and the registry."""

from __future__ import annotations

import os
import tempfile
import threading

import numpy as np
import pytest
from churnlake.operators import registry
from churnlake.operators.model import fit_preprocessing, model_pipeline


def test_stages_save_and_load(spark):
    df = spark.createDataFrame([("a", True, 1.0), ("b", None, None)], "c string, b boolean, n double")
    prep = fit_preprocessing(df, ["b"], ["n"], ["c"])
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "prep")
    prep.write().save(path)
    from pyspark.ml import PipelineModel

    again = PipelineModel.load(path)
    a = [r.features for r in prep.transform(df).collect()]
    b = [r.features for r in again.transform(df).collect()]
    assert a == b


def _free_text_rows(spark, n=400):
    """Rows whose category is free text in every other row, different each time; made up for the test."""
    rows = [
        (f"k{i}", None if i % 50 == 0 else f"typed {i}" if i % 2 else "card" if i % 3 else "cash", i % 3 == 0,
         None if i % 7 == 0 else float(i % 11), int(i % 3 == 0 or i % 11 > 7))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "k string, c string, b boolean, n double, label int")


def test_features_as_rows_equal_features_as_columns(spark):
    train = _free_text_rows(spark, 60)
    prep = fit_preprocessing(train, ["b"], ["n"], ["c"])
    encoder, scaler = prep.stages[:2]
    columns = encoder.output_columns()
    unseen = spark.createDataFrame([("x", "never typed", None, float("nan"), 0)], train.schema)
    rows = train.unionByName(unseen)
    encoded = encoder.transform(rows)
    entries = encoder.entries(rows, "k")
    for wide, long in [
        (encoded, entries),
        (scaler.transform(encoded), entries.withColumn("value", scaler.scaled_entry("position", "value"))),
    ]:
        expected = {(r.k, i + 1): r[c] for r in wide.collect() for i, c in enumerate(columns)}
        found = long.collect()
        assert len(found) == len(expected) and {(r.k, r.position): r.value for r in found} == expected


def test_free_text_does_not_widen_the_trees(spark):
    from churnlake.operators.model import fit_with_preprocessing

    train = _free_text_rows(spark).repartition(1).sortWithinPartitions("k")
    params = {"n_estimators": 5, "learning_rate": 0.3, "max_depth": 4, "min_child_weight": 1.0}
    model = model_pipeline(train, ["b"], ["n"], ["c"], params, "label", 1)
    # Both booleans, the number, and the three categories that four rows or more have: "", card and cash.
    assert model.stages[-2].numFeatures == 6
    every = fit_preprocessing(train, ["b"], ["n"], ["c"])
    wide = fit_with_preprocessing(every, every.transform(train), params, "label", 1)
    assert wide.stages[-2].numFeatures > 200
    a, b = ({r.k: r.probability for r in m.transform(train).collect()} for m in (model, wide))
    assert a == pytest.approx(b, abs=1e-12)


def test_sparse_features_differ_by_a_constant_only(spark):
    from churnlake.operators.model import fit_sparse_preprocessing

    train = _free_text_rows(spark, 60)
    unseen = spark.createDataFrame([("x", "never typed", None, float("nan"), 0)], train.schema)
    rows = train.unionByName(unseen)
    dense, sparse = (
        {r.k: r.features for r in fit(train, ["b"], ["n"], ["c"]).transform(rows).collect()}
        for fit in (fit_preprocessing, fit_sparse_preprocessing)
    )
    shift = dense["x"].toArray() - sparse["x"].toArray()
    for k, vector in sparse.items():
        assert dense[k].toArray() - vector.toArray() == pytest.approx(shift, abs=1e-12)
        # One place each for the boolean, the number and the category, however many categories there are.
        assert len(vector) > 30 and len(vector.indices) <= 3
