"""Times of alerts against running every pass of the monitor one by one."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from compare import TABLES
from flowpulse.operators.alert_times import alert_resolution
from flowpulse.operators.alerts import monitor_alerts_sql
from flowpulse.sources.tables import read_table
from rows import config_rows, empty, failure_rows, run_rows, task_rows, ts

STEP = dt.timedelta(minutes=5)


def stretches(con, first, last):
    """(alert identity, raised, resolved) from the monitor's SQL at every pass."""
    columns = "alert_type, dag_id, execution_date, task_id"
    open_since, found, time = {}, set(), first
    while time <= last:
        for table in ("dag_runs", "task_instances"):
            con.execute(f"CREATE OR REPLACE TEMP VIEW {table}_seen AS SELECT * FROM {table} WHERE landed_at <= TIMESTAMP '{time}'")
        raised = set(con.execute(f"SELECT DISTINCT {columns} FROM ({monitor_alerts_sql(str(time), 'dag_runs_seen', 'task_instances_seen')})").fetchall())
        found |= {(*alert, open_since.pop(alert), time) for alert in open_since.keys() - raised}
        open_since |= {alert: time for alert in raised - open_since.keys()}
        time += STEP
    return found | {(*alert, since, None) for alert, since in open_since.items()}


def resolved(frames, first, last):
    rows = alert_resolution(*frames, first, last).collect()
    assert all(r.minutes_to_resolution == (r.resolved_at and (r.resolved_at - r.raised_at).total_seconds() / 60) for r in rows)
    got = {tuple(r)[:6] for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("first, last", [("2026-03-22 00:00:00", "2026-03-23 06:00:00"), ("2026-04-12 05:02:00", "2026-04-12 12:03:30")])
def test_same_as_every_pass(spark, data_dir, first, last):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    names = ("dag_runs", "task_instances", "task_failures", "dag_config")
    got = resolved([read_table(spark, folder, n) for n in names], first, last)
    assert got and got == stretches(con, ts(first), ts(last))


def test_changes_out_of_order_and_retyped_runs(spark):
    """Made-up logs: a late older change, a run that becomes a backfill, and an alert that comes back."""
    day, noon = ts("2026-01-15 00:00:00"), ts("2026-01-15 12:00:00")

    def at(minutes):
        return noon + dt.timedelta(minutes=minutes)

    runs = [
        dict(change_id=1, state="running", landed_at=at(1)), dict(change_id=3, state="success", landed_at=at(20)),
        dict(change_id=2, state="failed", landed_at=at(31)), dict(change_id=4, state=None, landed_at=at(40)),
        dict(change_id=5, execution_date=at(0), state=" Success", landed_at=at(61)),
        dict(change_id=6, execution_date=at(0), state="running", run_type="backfill", landed_at=at(75)),
        dict(change_id=7, dag_id="other", state="running", landed_at=at(0))]
    tasks = [
        dict(task_id="a", start_date=at(0), end_date=at(2), landed_at=at(3)),
        dict(task_id="c", task_order=3, start_date=at(9), end_date=at(11), landed_at=at(11)),
        dict(task_id="b", task_order=2, start_date=at(4), end_date=at(8), landed_at=at(14)),
        dict(task_id="c", task_order=3, start_date=at(9), end_date=at(11), landed_at=at(45), state="FAILED ", change_id=9),
        dict(task_id="c", task_order=3, start_date=at(20), end_date=at(22), landed_at=at(52), change_id=10, max_retries=0),
        dict(task_id="c", task_order=3, start_date=at(20), end_date=None, landed_at=at(57), change_id=11, max_retries=0, state="failed")]
    failures = [dict(task_id="c"), dict(task_id="c")]
    frames = [run_rows(spark, runs), task_rows(spark, tasks), failure_rows(spark, failures),
              config_rows(spark, [dict(max_minutes=725), dict(dag_id="other", is_target=False, max_minutes=1)])]
    con = duckdb.connect()
    for name, frame in zip(("dag_runs", "task_instances", "task_failures", "dag_config"), frames):
        con.register(f"{name}_rows", frame.toArrow())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")
    got = resolved(frames, noon, at(120))
    assert got == stretches(con, noon, at(120))
    assert ("run_overrun", "d", day, None, at(10), at(20)) in got and ("run_overrun", "d", day, None, at(40), at(65)) in got
    assert ("task_gap", "d", day, "c", at(15), None) not in got and ("task_failed", "d", day, "c", at(60), None) in got


def test_no_rows(spark):
    frames = [empty(spark, n) for n in ("dag_runs", "task_instances", "task_failures", "dag_config")]
    assert alert_resolution(*frames).collect() == []
