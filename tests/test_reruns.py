"""Table jobs run again, side by side, and in new sessions over the same storage."""

from __future__ import annotations

import subprocess
import sys

from churnlake import churn
from churnlake.operators import registry
from churnlake.plans import base_tables, change_feed
from tests.conftest import data_dir

JOB = """
import sys
from churnlake.plans.change_feed import apply_service_changes
from churnlake.operators import registry
from churnlake.session import local_session
spark = local_session(cores=2, warehouse_dir=sys.argv[1] + "/warehouse", checkpoint_dir=sys.argv[1] + "/shared")
rows = apply_service_changes(spark, sys.argv[2], "churn").count()
registry.register(spark, "shared_registry.models", "m", "somewhere")
print("RESULT", rows, len(registry.stages(spark, "shared_registry.models", "m")))
"""


def test_new_processes_share_storage(spark, tmp_path):
    """Two processes at once, then a third: same rows, and earlier candidates are found."""
    data = data_dir("sf0.001")
    want = change_feed.current_service_features(spark, data).count()

    def start():
        return subprocess.Popen([sys.executable, "-c", JOB, str(tmp_path), data], stdout=subprocess.PIPE, text=True)

    both = [start(), start()]
    results = [p.communicate(timeout=600)[0] for p in both] + [start().communicate(timeout=600)[0]]
    found = [r.partition("RESULT ")[2].split() for r in results]
    assert [int(f[0]) for f in found] == [want] * 3
    assert int(found[2][1]) >= 2


def test_feed_is_read_once_for_current_features(spark):
    plan = change_feed.current_service_features(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("service_changes.parquet") == 1


def test_rerun_in_one_session(spark):
    first = base_tables.build_service_feature_table(spark, data_dir("sf0.001"))
    second = base_tables.build_service_feature_table(spark, data_dir("sf0.001"))
    assert first.count() == second.count() == first.select(churn.KEY).distinct().count()
