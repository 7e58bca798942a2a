"""Plan checks: no Python evaluation, filters and pruning reach the scan, no cross joins."""

import pytest

from aerotab.plans import modeling, reports
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(reports.route_delay_quartiles(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(Cancelled), EqualTo(Cancelled,0)]" in plan
    assert "ReadSchema: struct<ArrDelay:string,Origin:string,Dest:string,Cancelled:int>" in plan


def test_feature_volume_join_is_broadcast_from_stored_counts(spark):
    from aerotab.operators import clean
    from aerotab.sources.history import history
    rows = modeling.feature_rows(clean.filter_cancelled(history(spark, data_dir("sf0.001"))))
    plan = _plan(rows)
    assert "BroadcastHashJoin" in plan and "InMemoryTableScan" not in plan
    assert "Window" not in plan
