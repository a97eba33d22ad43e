"""Plan shape: no Python in the plans, windows always partitioned, few exchanges."""

import re

import pytest

from stress_signals import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    ("stress_alerts", jobs.stress_alerts, 2),
    ("signal_panel", jobs.signal_panel, 2),
    ("stress_panel", jobs.stress_panel, 2),
    ("monitor_backfill", jobs.monitor_backfill, 2),
    ("point_in_time_alerts", jobs.point_in_time_alerts, 2),
    ("current_observations", jobs.current_observations, 1),
]


@pytest.mark.parametrize("name,query,max_exchanges", QUERIES, ids=[q[0] for q in QUERIES])
def test_plan_shape(spark, sf0001, name, query, max_exchanges):
    plan = physical(query(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert plan.count("Exchange") <= max_exchanges, plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "window without a partition"


def test_filters_reach_the_scan(spark, sf0001):
    df = jobs.stress_alerts(spark, sf0001)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(obs_date), GreaterThanOrEqual(obs_date,2025-12-31), LessThanOrEqual(obs_date,2026-12-31)" in plan
    assert "ReadSchema: struct<entity_id:bigint,series_id:string,obs_date:date,value:double,ingested_at:timestamp_ntz>" in plan
