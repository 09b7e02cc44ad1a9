"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

from convolytics.plans import metrics


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_join_is_an_equi_join(spark, data_root):
    p = plan(metrics.geo_distribution(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
