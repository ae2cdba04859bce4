"""Plan shape: no Python in the hot path, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from flowpulse.plans import batch

ALERT_JOBS = ["deadline_alerts", "task_gap_alerts", "run_overrun_alerts", "failed_task_alerts",
              "monitor_alerts", "job_failure_alerts", "adjacent_task_pairs", "table_availability_history",
              "concurrency_peaks", "history_row_count", "failure_streaks", "run_duration_ewma"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALERT_JOBS)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_current_state_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(batch.failed_task_instances(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_column_pruning_reaches_the_scan(spark, data_dir):
    plan = _plan(batch.latest_execution_date(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<dag_id:string,execution_date:timestamp_ntz>" in plan


def test_filter_pushdown_for_config_targets(spark, data_dir):
    plan = _plan(batch.monitor_gate(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(is_target,true)" in plan
