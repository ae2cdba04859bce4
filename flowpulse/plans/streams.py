"""Streaming jobs run to completion over what has landed (trigger availableNow).

Each job takes the landing folder, reads the change logs or payloads as
file streams, and writes below a run folder (checkpoint, state, output),
by default a fresh one inside the shared work folder. Run it again with the
same ``run_dir`` to pick up newly landed files: the checkpoint resumes
where the previous run stopped.
"""

from __future__ import annotations

import hashlib

from flowpulse import schemas
from flowpulse.functions.columns import DEFAULT_AS_OF
from flowpulse.operators.current import RUN_KEY, TASK_KEY
from flowpulse.session import ensure_utc, new_run_dir
from flowpulse.sources.tables import read_landed, stream_table
from flowpulse.streaming import changes, history, monitor, outbox, overdue, upsert
from flowpulse.streaming.storage import read_parquet_if_exists


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def task_instances_current(spark, folder, run_dir=None):
    """Upsert the task change log into a current-state table; returns that table."""
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "task_instances_current")
    _run(upsert.start_current_table(stream_table(spark, folder, "task_instances"), f"{run_dir}/table",
                                    f"{run_dir}/checkpoint", TASK_KEY))
    return upsert.read_current_table(spark, f"{run_dir}/table", schemas.TASK_INSTANCES)


def dag_runs_current(spark, folder, run_dir=None):
    """Upsert the run change log into a current-state table; returns that table."""
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "dag_runs_current")
    _run(upsert.start_current_table(stream_table(spark, folder, "dag_runs"), f"{run_dir}/table",
                                    f"{run_dir}/checkpoint", RUN_KEY))
    return upsert.read_current_table(spark, f"{run_dir}/table", schemas.DAG_RUNS)


def task_changes_dedup_stream(spark, folder, run_dir=None):
    """Append-only clean change table, each change_id once; returns the table."""
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "task_changes_dedup")
    _run(changes.start_dedup_stream(stream_table(spark, folder, "task_instances"), f"{run_dir}/table",
                                    f"{run_dir}/checkpoint"))
    return read_parquet_if_exists(spark, f"{run_dir}/table", schemas.TASK_INSTANCES)


def state_changes_windowed_stream(spark, folder, run_dir=None, max_files_per_trigger=None):
    """Distinct task changes per 15-minute event-time window and state."""
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "state_changes_windowed")
    source = stream_table(spark, folder, "task_instances", max_files_per_trigger)
    _run(changes.start_windowed_state_counts(source,
                                             f"{run_dir}/counts", f"{run_dir}/checkpoint"))
    return changes.read_window_counts(spark, f"{run_dir}/counts")


def running_tasks_stream(spark, folder, run_dir=None):
    """Per-DAG count of task instances currently running, kept by a stream."""
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "running_tasks")
    _run(changes.start_running_counts(stream_table(spark, folder, "task_instances"), f"{run_dir}/state",
                                      f"{run_dir}/counts", f"{run_dir}/checkpoint"))
    return changes.read_latest_counts(spark, f"{run_dir}/counts/counts", changes.RUNNING_COUNTS, ["dag_id"])


def task_history_stream(spark, folder, as_of=DEFAULT_AS_OF, run_dir=None, table=None):
    """Keep the task history current as task payloads land; returns the history table."""
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "task_history_stream")
    table = table or f"task_history_{hashlib.sha256(run_dir.encode()).hexdigest()[:12]}"  # a restart finds it again
    run_payloads = read_landed(spark, folder, "run_payloads")
    _run(history.start_history_stream(spark, run_payloads, stream_table(spark, folder, "task_payloads"),
                                      table, f"{run_dir}/history", f"{run_dir}/state",
                                      f"{run_dir}/checkpoint", as_of))
    return spark.table(table)


def monitor_stream(spark, folder, as_of=DEFAULT_AS_OF, run_dir=None):
    """Monitor alerts for every DAG whose runs or tasks changed; returns the outbox."""
    ensure_utc(spark)
    task_failures, dag_config = (read_landed(spark, folder, n) for n in ("task_failures", "dag_config"))
    run_dir = run_dir or new_run_dir(spark, "monitor_stream")
    _run(monitor.start_monitor_stream(spark, stream_table(spark, folder, "dag_runs"),
                                      stream_table(spark, folder, "task_instances"), task_failures,
                                      dag_config, f"{run_dir}/state", f"{run_dir}/outbox",
                                      f"{run_dir}/checkpoint", as_of))
    return monitor.read_outbox(spark, f"{run_dir}/outbox", f"{run_dir}/state")


def overdue_alerts_stream(spark, folder, run_dir=None, max_files_per_trigger=None):
    """Deadline and overrun alerts, each sent when it falls due; returns the outbox."""
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "overdue_alerts")
    run_changes, task_changes = (stream_table(spark, folder, n, max_files_per_trigger) for n in ("dag_runs", "task_instances"))
    _run(overdue.start_overdue_alerts(run_changes, task_changes, read_landed(spark, folder, "dag_config"), f"{run_dir}/outbox",
                                      f"{run_dir}/state", f"{run_dir}/checkpoint"))
    return outbox.read_sent(spark, f"{run_dir}/outbox", f"{run_dir}/state", overdue.OVERDUE_ALERTS)


def late_task_starts_stream(spark, folder, max_gap_minutes=5, run_dir=None, max_files_per_trigger=None):
    """Tasks that didn't start in time after the one before them, also if they never start; returns the outbox."""
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "late_task_starts")
    _run(overdue.start_late_task_starts(stream_table(spark, folder, "task_instances", max_files_per_trigger), f"{run_dir}/outbox",
                                        f"{run_dir}/state", f"{run_dir}/checkpoint", max_gap_minutes))
    return outbox.read_sent(spark, f"{run_dir}/outbox", f"{run_dir}/state", overdue.LATE_STARTS)
