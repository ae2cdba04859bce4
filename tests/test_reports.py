"""Owner reports, budgets, rerun plans, incidents and retries: made-up logs with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from flowpulse import schemas
from flowpulse.operators.recovery import incident_report, rerun_plan, retry_value_by_error
from flowpulse.operators.reports import budget_proposal, owner_weekly_report
from rows import T0, config_rows, empty, failure_rows, run_rows, task_rows, ts

DAY = dt.timedelta(days=1)


def after(minutes, start=T0):
    return start + dt.timedelta(minutes=minutes)


def test_owner_totals_and_unknown_owner(spark):
    sunday, monday = ts("2026-01-18 23:59:00"), ts("2026-01-19 00:00:00")
    runs = run_rows(spark, [
        dict(execution_date=sunday, state="running"), dict(execution_date=sunday, state=" Success"), dict(execution_date=monday, state="failed"),
        dict(dag_id="e", execution_date=monday, state=None), dict(dag_id="stray", execution_date=monday, state="FAILED")])
    tries = failure_rows(spark, [dict(execution_date=monday, end_date=after(90)), dict(dag_id="stray", execution_date=sunday, end_date=after(30))])
    config = config_rows(spark, [dict(owner="ann"), dict(dag_id="e", owner="ann"), dict(dag_id="unused", owner="bob")])
    one, two = dt.date(2026, 1, 12), dt.date(2026, 1, 19)
    got = {tuple(r) for r in owner_weekly_report(runs, tries, config).collect()}
    assert got == {
        ("ann", one, 1, 1, 0, 0, 0.0), ("ann", two, 2, 0, 1, 1, 1.5), ("ann", None, 3, 1, 1, 1, 1.5),
        ("(none)", one, 0, 0, 0, 1, 0.5), ("(none)", two, 1, 0, 1, 0, 0.0), ("(none)", None, 1, 0, 1, 1, 0.5), (None, None, 4, 1, 2, 2, 2.0)}
    assert owner_weekly_report(empty(spark, "dag_runs"), empty(spark, "task_failures"), config).collect() == []


def test_budget_lets_one_in_so_many_exceed_it(spark):
    def run(day, seconds, **more):
        date = T0 + day * DAY
        return dict(execution_date=date, end_date=date + dt.timedelta(seconds=seconds), state="success", **more)

    rows = [run(k, 60 * k) for k in range(1, 11)] + [run(20, 6000, run_type="backfill"), run(21, 9999) | dict(state="failed")]
    rows += [run(1, 601, dag_id="e"), run(1, 0, dag_id="instant")]
    config = config_rows(spark, [dict(max_minutes=7), dict(dag_id="e", max_minutes=0)])
    got = {r.dag_id: tuple(r)[1:] for r in budget_proposal(run_rows(spark, rows), config, one_in=5).collect()}
    assert got == {"d": (10, 7, 3, 8), "e": (1, 0, 0, 11), "instant": (1, None, 0, 1)}


def test_rerun_plan_restarts_at_the_first_bad_task(spark):
    runs = run_rows(spark, [dict(state="failed"), dict(execution_date=T0 + DAY, state="failed"), dict(execution_date=T0 - DAY, state="success"),
                            dict(execution_date=T0 + 2 * DAY, state="Failed ")])
    ok = dict(state="success", start_date=T0)
    tasks = task_rows(spark, [
        dict(task_id="b", task_order=2, state="FAILED"), dict(task_id="c", task_order=3, state="upstream_failed"), dict(task_id="a", task_order=2, state="failed"),
        dict(task_id="a", execution_date=T0 - DAY, end_date=after(10), **ok), dict(task_id="a", execution_date=T0 + DAY, end_date=after(20), **ok),
        dict(task_id="b", execution_date=T0 - DAY, end_date=after(1), **ok), dict(task_id="b", execution_date=T0 + 2 * DAY, state="failed")])
    got = [tuple(r)[1:] for r in rerun_plan(runs, tasks).orderBy("execution_date").collect()]
    assert got == [(T0, 1, "a", 3, 1, 16.0), (T0 + 2 * DAY, 2, "b", 1, 0, 1.0)]


def job_rows(spark, rows):
    defaults = dict(dag_id="d", task_id="t", execution_date=T0, started_at=T0, finished_at=after(60), exit_code=1, command="", traceback=None)
    return spark.createDataFrame([tuple({**defaults, "result_id": i, **r}[f.name] for f in schemas.JOB_RESULTS.fields) for i, r in enumerate(rows)],
                                 schemas.JOB_RESULTS)


def test_incident_names_first_failure_and_recovery(spark):
    runs = run_rows(spark, [
        dict(state="failed"), dict(execution_date=T0 + DAY, state="failed"), dict(execution_date=T0 + 2 * DAY, state="success", end_date=after(7)),
        dict(execution_date=T0 + 3 * DAY, state="success", end_date=after(9)), dict(execution_date=T0 + 4 * DAY, state="failed")])
    tasks = task_rows(spark, [
        dict(task_id="late", state="failed", end_date=after(9)), dict(task_id="first", state="failed", end_date=after(5), task_order=7),
        dict(task_id="open", state="failed", task_order=0), dict(task_id="next", state="upstream_failed")])
    jobs = job_rows(spark, [dict(task_id="first", traceback="a.Old: x"), dict(task_id="first", traceback="a.New: y"), dict(task_id="first"),
                            dict(task_id="late", traceback="b.Other: z")])
    got = [tuple(r)[1:] for r in incident_report(runs, tasks, failure_rows(spark, [{}, {}]), jobs, config_rows(spark, [dict(owner="ann")]))
           .orderBy("execution_date").collect()]
    assert got == [(T0, "ann", "first", after(5), "a.New", 2, 1, after(7)), (T0 + DAY, "ann", None, None, None, 0, 0, after(7)),
                   (T0 + 4 * DAY, "ann", None, None, None, 0, 0, None)]


def test_retries_count_for_the_error_before_them(spark):
    jobs = job_rows(spark, [
        dict(traceback="A: 1"), dict(traceback="B: 1", started_at=after(1), finished_at=after(31)), dict(started_at=after(2), finished_at=after(62)),
        dict(task_id="u", traceback="A: 1"), dict(task_id="v", traceback="no signature")])
    got = {tuple(r) for r in retry_value_by_error(jobs).collect()}
    assert got == {("A", 2, 1, 0, 0.0, 0.5), ("B", 1, 1, 1, 1.0, 1.0), (None, 1, 0, 0, None, 0.0)}
