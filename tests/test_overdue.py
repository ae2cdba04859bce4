"""Alerts that fall due as time passes, against applying their rules at every moment of small made-up logs."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

import pytest

from compare import diff_rows, duckdb_frame, rows_of
from flowpulse.operators.overdue import overdue_alerts
from flowpulse.operators.tasks import LATE_TASK_STARTS_SQL
from flowpulse.plans import streams
from landing import land_parts
from rows import config_rows, run_rows, task_rows, ts
from test_streams import _forget_last_commit

TICK = dt.timedelta(microseconds=1)
START = ts("2026-03-28 06:00:00")  # London's clocks go forward the night after
BUDGETS = {"a": 90, "b": 600, "c": None, "d": 0}


def made_up_logs(seed: int) -> tuple[list[dict], list[dict]]:
    rng, runs, tasks = random.Random(seed), [], []

    def landed():
        return START + dt.timedelta(minutes=30 * rng.randrange(100))

    for dag in BUDGETS:
        for _ in range(9):
            date = START + dt.timedelta(hours=12 * rng.randrange(4))
            runs.append(dict(dag_id=dag, execution_date=date, run_type=rng.choice(["scheduled", "scheduled", "backfill"]),
                             state=rng.choice(["running", " Success", None]), landed_at=landed(), change_id=rng.randrange(10**9)))
            tasks.append(dict(dag_id=dag, execution_date=date, task_id=rng.choice(["t", "u", "check_dag_status"]), landed_at=landed(),
                              end_date=rng.choice([None, date]), change_id=rng.randrange(10**9)))
    return runs, tasks


def raised_at_every_moment(runs: list[dict], tasks: list[dict]) -> set[tuple]:
    landings = {row["landed_at"] for row in runs + tasks}
    deadlines = {dt.datetime(2026, 3, day, 10, tzinfo=ZoneInfo("Europe/London")).astimezone(dt.timezone.utc).replace(tzinfo=None)
                 for day in range(28, 32)}
    budgets = {run["execution_date"] + dt.timedelta(minutes=BUDGETS[run["dag_id"]] or 0) for run in runs}
    found: dict[tuple, dt.datetime] = {}
    for now in sorted(t for t in landings | {limit + TICK for limit in deadlines | budgets} if t <= max(landings)):
        time = now if now in landings else now - TICK  # a condition that time completes holds just after its limit
        current = {}
        for row in sorted(runs + tasks, key=lambda row: row["change_id"]):
            if row["landed_at"] <= now:
                current[row["dag_id"], row["execution_date"], row.get("task_id")] = row
        local = now.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Europe/London"))
        for dag, budget in BUDGETS.items():
            known = [row for (d, _, task), row in current.items() if d == dag and task is None]
            if not known:
                continue
            newest = max(row["execution_date"] for row in known)
            still_open = any(d == dag and date == newest and task not in (None, "check_dag_status") and row["end_date"] is None
                             for (d, date, task), row in current.items())
            if still_open and local.replace(tzinfo=None) > local.replace(hour=10, minute=0, second=0, microsecond=0, tzinfo=None):
                found.setdefault(("deadline", dag, newest), time)
            scheduled = max((row for row in known if row["run_type"] != "backfill"), key=lambda row: row["execution_date"], default=None)
            failing = scheduled and (scheduled["state"] or "").strip().lower() != "success"
            if dag != "b" and failing and budget and now - newest > dt.timedelta(minutes=budget):
                found.setdefault(("run_overrun", dag, newest), time)
    return {(*alert, time) for alert, time in found.items()}


def config(spark):
    return config_rows(spark, [dict(dag_id=dag, max_minutes=budget, is_target=dag != "b") for dag, budget in BUDGETS.items()])


@pytest.mark.parametrize("seed", range(4))
def test_every_moment(spark, seed):
    runs, tasks = made_up_logs(seed)
    end = max(row["landed_at"] for row in runs + tasks)
    got = overdue_alerts(run_rows(spark, runs * 2), task_rows(spark, tasks * 2), config(spark)).collect()
    assert {(r.alert_type, r.dag_id, r.execution_date, r.raised_at) for r in got if r.visible_from <= end} == raised_at_every_moment(runs, tasks)


@pytest.mark.parametrize("newest_first", [False, True])
def test_stream_in_any_order_with_a_restart_and_a_replay(spark, tmp_path, newest_first):
    runs, tasks = made_up_logs(7)
    folder, run_dir = str(tmp_path / "landing"), str(tmp_path / "run")
    config(spark).write.parquet(f"{folder}/dag_config.parquet")
    limits = [START - TICK, *(START + dt.timedelta(hours=h) for h in (12, 30, 60))]
    parts = list(zip(limits, limits[1:]))
    for n, (low, high) in enumerate(reversed(parts) if newest_first else parts):
        for name, rows, build in (("dag_runs", runs, run_rows), ("task_instances", tasks, task_rows)):
            build(spark, [row for row in rows if low < row["landed_at"] <= high]).write.parquet(f"{folder}/{name}_{n}.parquet")
        got = streams.overdue_alerts_stream(spark, folder, run_dir=run_dir).collect()
    expected = raised_at_every_moment(runs, tasks)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    _forget_last_commit(f"{run_dir}/checkpoint")
    assert {tuple(r) for r in streams.overdue_alerts_stream(spark, folder, run_dir=run_dir).collect()} == expected


def test_a_silent_run_is_reported_when_another_dag_moves_time(spark, tmp_path):
    folder, run_dir = str(tmp_path / "landing"), str(tmp_path / "run")
    config_rows(spark, [dict(dag_id="silent", max_minutes=60)]).write.parquet(f"{folder}/dag_config.parquet")
    task_rows(spark, []).write.parquet(f"{folder}/task_instances_0.parquet")
    seen = []
    for n, (dag, landed) in enumerate([("silent", START), ("other", START + dt.timedelta(hours=1)), ("other", START + dt.timedelta(hours=2)),
                                       ("other", START + dt.timedelta(hours=3))]):
        run_rows(spark, [dict(dag_id=dag, execution_date=START, landed_at=landed, change_id=n)]).write.parquet(f"{folder}/dag_runs_{n}.parquet")
        seen.append([tuple(r) for r in streams.overdue_alerts_stream(spark, folder, run_dir=run_dir).collect()])
    alert = ("run_overrun", "silent", START, START + dt.timedelta(hours=1))
    assert seen == [[], [], [alert], [alert]]


@pytest.mark.parametrize("order", ["landed_at", "landed_at DESC", "hash(change_id)"])
def test_late_starts_in_any_order(spark, data_dir, tmp_path, order):
    source, landing, run_dir = f"{data_dir}/sf0.001", tmp_path / "landing", str(tmp_path / "run")
    landing.mkdir()
    expected = duckdb_frame(source, LATE_TASK_STARTS_SQL)
    for n in range(3):
        land_parts(source, str(landing), "task_instances", 3, order=order, start=n, stop=n + 1)
        got = streams.late_task_starts_stream(spark, str(landing), run_dir=run_dir)
    columns = list(expected.columns)
    assert len(expected) and not diff_rows(rows_of(got.toPandas(), columns), rows_of(expected, columns))
    _forget_last_commit(f"{run_dir}/checkpoint")
    again = streams.late_task_starts_stream(spark, str(landing), run_dir=run_dir)
    assert not diff_rows(rows_of(again.toPandas(), columns), rows_of(expected, columns))
