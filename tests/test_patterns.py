"""Segments and correlations on small rows made up for the tests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnlake.operators.correlation import correlations
from churnlake.operators.segments import raised_segments

SCHEMA = "a string, b string, hit int"


def segments(spark, rows, **options):
    df = spark.createDataFrame(rows, SCHEMA)
    found = raised_segments(df, {"b": F.col("b"), "a": F.col("a")}, F.col("hit") == 1, **options)
    return {r.segment: (r.conditions, r.rows, r.positives, r.gain) for r in found.collect()}


def test_a_segment_beats_its_parts_and_all_rows(spark):
    rows = [("x & y", "1", 1)] * 4 + [("x & y", "2", 0)] * 4 + [("z", "1", 0)] * 4 + [(None, "2", None)] * 4
    got = segments(spark, rows)
    assert got == {
        "a=x & y": (1, 8, 4, 0.25),
        "b=1": (1, 8, 4, 0.25),
        "a=x & y & b=1": (2, 4, 4, 0.5),
    }
    assert set(segments(spark, rows, most=1)) == {"a=x & y", "b=1"}
    assert set(segments(spark, rows, least_percent=30)) == {"a=x & y", "b=1"}


def test_no_segments_without_rows_or_values(spark):
    assert segments(spark, []) == {}
    assert segments(spark, [(None, None, 1)] * 3) == {}


def counting_rows(spark, df):
    """The same rows, and a counter of how many of them have been computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row

    return spark.createDataFrame(df.rdd.map(count), df.schema), seen


def test_segments_compute_their_rows_once(spark):
    rows = spark.createDataFrame([("x", "1", 1), ("x", "2", 0), (None, "1", None), ("x", "1", 1)] * 5, SCHEMA)
    df, seen = counting_rows(spark, rows)
    found = raised_segments(df, {"a": F.col("a"), "b": F.col("b")}, F.col("hit") == 1)
    assert {r.segment: (r.rows, r.positives) for r in found.collect()} == {
        "a=x": (15, 10), "b=1": (15, 10), "a=x & b=1": (10, 10)
    }
    assert seen.value == 20


def test_correlations_of_ties_gaps_and_constants(spark):
    rows = [(1.0, 10, True, None), (2.0, 10, False, None), (2.0, 30, None, None), (None, 99, True, None), (8.0, 40, True, None)]
    df = spark.createDataFrame(rows, "x double, y int, flag boolean, none double")
    got = {(r.column_a, r.column_b): r[2:] for r in correlations(df, ["y", "x", "flag", "none"]).collect()}
    assert len(got) == 6
    n, pearson, spearman = got["x", "y"]
    # Ranks 1, 2.5, 2.5, 4 against 1.5, 1.5, 3, 4.
    assert n == 4 and math.isclose(spearman, 3.75 / 4.5)
    assert math.isclose(pearson, 117.5 / math.sqrt(30.75 * 675))
    assert got["flag", "x"][0] == 3
    assert got["none", "x"] == got["none", "y"] == got["flag", "none"] == (0, None, None)
    empty = correlations(df.limit(0), ["x", "y"]).collect()
    assert [tuple(r) for r in empty] == [("x", "y", 0, None, None)]


def test_correlations_compute_their_rows_once(spark):
    """Ranks are those among the rows that have both columns; a flag's rank correlation needs no ranks."""
    rows = [(float(k * 7 % 20) ** 2, k if k % 3 else None, k % 4 > 1 if k % 5 else None) for k in range(20)]
    df, seen = counting_rows(spark, spark.createDataFrame(rows, "x double, y int, flag boolean"))
    got = {(r.column_a, r.column_b): r[2:] for r in correlations(df, ["x", "y", "flag"]).collect()}
    assert seen.value == 20

    def ranks(values):
        return [sum(v < w for v in values) + (values.count(w) + 1) / 2 for w in values]

    def pearson(a, b):
        da, db = [x - sum(a) / len(a) for x in a], [x - sum(b) / len(b) for x in b]
        return sum(x * y for x, y in zip(da, db)) / math.sqrt(sum(x * x for x in da) * sum(y * y for y in db))

    place = {"x": 0, "y": 1, "flag": 2}
    for (a, b), (n, linear, by_rank) in got.items():
        both = [(float(r[place[a]]), float(r[place[b]])) for r in rows if None not in (r[place[a]], r[place[b]])]
        left, right = map(list, zip(*both))
        assert n == len(both)
        assert math.isclose(linear, pearson(left, right), abs_tol=1e-12)
        assert math.isclose(by_rank, pearson(ranks(left), ranks(right)), abs_tol=1e-12)
