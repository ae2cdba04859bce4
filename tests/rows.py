"""Builders of small input tables with the declared schemas, for hand-written cases.

All DAG, task and table names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from flowpulse import schemas

T0 = dt.datetime(2026, 1, 15, 0, 0)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def task_rows(spark, rows):
    defaults = dict(dag_id="d", task_id="t", run_id="scheduled__x", execution_date=T0, task_order=1,
                    try_number=1, max_retries=1, state="success", queued_at=None, start_date=None,
                    end_date=None, duration=None, hostname="h", pool="default_pool", operator="BashOperator",
                    change_id=None, landed_at=T0)
    out = []
    for i, r in enumerate(rows):
        rec = {**defaults, **r}
        if rec["change_id"] is None:
            rec["change_id"] = i + 1
        out.append(tuple(rec[f.name] for f in schemas.TASK_INSTANCES.fields))
    return spark.createDataFrame(out, schemas.TASK_INSTANCES)


def run_rows(spark, rows):
    defaults = dict(dag_id="d", run_id="scheduled__x", run_type="scheduled", execution_date=T0, state="running",
                    external_trigger=False, start_date=T0, end_date=None, change_id=None, landed_at=T0)
    out = []
    for i, r in enumerate(rows):
        rec = {**defaults, **r}
        if rec["change_id"] is None:
            rec["change_id"] = i + 1
        out.append(tuple(rec[f.name] for f in schemas.DAG_RUNS.fields))
    return spark.createDataFrame(out, schemas.DAG_RUNS)


def config_rows(spark, rows):
    defaults = dict(dag_id="d", schedule_interval="@daily", owner="o", is_target=True, max_minutes=None,
                    recipients=None)
    return spark.createDataFrame([tuple({**defaults, **r}[f.name] for f in schemas.DAG_CONFIG.fields)
                                  for r in rows], schemas.DAG_CONFIG)


def failure_rows(spark, rows):
    defaults = dict(fail_id=None, dag_id="d", task_id="t", execution_date=T0, start_date=T0, end_date=T0,
                    duration=None)
    out = []
    for i, r in enumerate(rows):
        rec = {**defaults, **r}
        if rec["fail_id"] is None:
            rec["fail_id"] = i + 1
        out.append(tuple(rec[f.name] for f in schemas.TASK_FAILURES.fields))
    return spark.createDataFrame(out, schemas.TASK_FAILURES)


def empty(spark, name):
    return spark.createDataFrame([], schemas.INPUTS[name])
