"""Property-based checks of the split quotas and exact quantiles against brute force."""

from __future__ import annotations

import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnlake.operators.profile import exact_quantiles
from churnlake.operators.sampling import class_quotas


def quotas_of(spark, counts, fraction):
    rows = class_quotas(spark.createDataFrame(list(counts.items()), "label int, n bigint"), fraction)
    return {r.label: r.quota for r in rows.collect()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    counts=st.dictionaries(st.integers(0, 5), st.integers(0, 500), min_size=1, max_size=6),
    fraction=st.sampled_from([0.1, 0.5, 0.9, 0.25, 0.333]),
)
def test_quotas_follow_largest_remainder(spark, counts, fraction):
    q = quotas_of(spark, counts, fraction)
    f = Fraction(str(fraction))
    n = sum(counts.values())
    assert sum(q.values()) == math.floor(f * n)
    for c, k in counts.items():
        assert math.floor(f * k) <= q[c] <= math.floor(f * k) + 1
    bumped = [c for c in counts if q[c] > math.floor(f * counts[c])]
    kept = [c for c in counts if q[c] == math.floor(f * counts[c])]
    for b in bumped:
        for k in kept:
            rb = f * counts[b] - math.floor(f * counts[b])
            rk = f * counts[k] - math.floor(f * counts[k])
            assert rb > rk or (rb == rk and b < k)


def brute_quantile(values, q):
    ordered = sorted(values)
    for v in ordered:
        if sum(1 for x in ordered if x <= v) >= q * len(ordered):
            return v
    return None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60))
def test_exact_quantiles_match_definition(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.75], buckets=4)
    assert got == [brute_quantile(values, q) for q in (0.25, 0.5, 0.75)]
