"""Streams equal their batch forms, survive restarts and ignore replays and landing order."""

from __future__ import annotations

import pytest
from landing import copy_table, land_parts
from pyspark.sql import functions as F

from compare import diff_rows, duckdb_frame, rows_of
from flowpulse import schemas
from flowpulse.operators import alerts, current, history, quality
from flowpulse.operators.current import current_tasks
from flowpulse.plans import streams
from flowpulse.sources.tables import read_table
from flowpulse.streaming import changes


def same(a, b):
    cols = a.columns
    return not diff_rows(rows_of(a.toPandas(), cols), rows_of(b.select(*cols).toPandas(), cols))


@pytest.fixture()
def landing(tmp_path):
    d = tmp_path / "landing"
    d.mkdir()
    return str(d)


def test_task_current_table_batches_order_and_replay(spark, data_dir, landing, tmp_path):
    src = f"{data_dir}/odd"
    expected = current_tasks(read_table(spark, src, "task_instances"))
    run_dir = str(tmp_path / "run")
    land_parts(src, landing, "task_instances", 3, stop=2)
    streams.task_instances_current(spark, landing, run_dir=run_dir)
    land_parts(src, landing, "task_instances", 3, start=2)
    got = streams.task_instances_current(spark, landing, run_dir=run_dir)
    assert same(expected, got)
    # no new files: a restart changes nothing
    assert same(expected, streams.task_instances_current(spark, landing, run_dir=run_dir))
    # reversed landing order, in a fresh run
    rev = str(tmp_path / "rev")
    other = tmp_path / "landing_rev"
    other.mkdir()
    land_parts(src, str(other), "task_instances", 4, order="landed_at DESC")
    assert same(expected, streams.task_instances_current(spark, str(other), run_dir=rev))


def test_run_current_table(spark, data_dir, landing, tmp_path):
    src = f"{data_dir}/odd"
    land_parts(src, landing, "dag_runs", 3)
    got = streams.dag_runs_current(spark, landing, run_dir=str(tmp_path / "run"))
    assert same(current.current_runs(read_table(spark, src, "dag_runs")), got)


def test_dedup_stream_restart(spark, data_dir, landing, tmp_path):
    src = f"{data_dir}/odd"
    run_dir = str(tmp_path / "run")
    land_parts(src, landing, "task_instances", 3, stop=1)
    streams.task_changes_dedup_stream(spark, landing, run_dir=run_dir)
    land_parts(src, landing, "task_instances", 3, start=1)
    streams.task_changes_dedup_stream(spark, landing, run_dir=run_dir)
    got = streams.task_changes_dedup_stream(spark, landing, run_dir=run_dir)
    expected = current.distinct_changes(read_table(spark, src, "task_instances"))
    assert got.count() == got.select("change_id").distinct().count()
    assert same(expected, got)


def test_running_counts_stream(spark, data_dir, landing, tmp_path):
    src = f"{data_dir}/odd"
    run_dir = str(tmp_path / "run")
    land_parts(src, landing, "task_instances", 3, stop=2)
    streams.running_tasks_stream(spark, landing, run_dir=run_dir)
    land_parts(src, landing, "task_instances", 3, start=2)
    got = streams.running_tasks_stream(spark, landing, run_dir=run_dir)
    cur = current_tasks(read_table(spark, src, "task_instances"))
    expected = cur.groupBy("dag_id").agg(
        F.count(F.when(F.lower(F.trim("state")) == "running", 1)).alias("running"))
    assert same(expected, got)


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_windowed_counts_stream(spark, data_dir, landing, tmp_path, files_per_batch):
    src = f"{data_dir}/sf0.001"
    land_parts(src, landing, "task_instances", 4)
    got = streams.state_changes_windowed_stream(spark, landing, run_dir=str(tmp_path / "run"),
                                                max_files_per_trigger=files_per_batch)
    expected = duckdb_frame(src, changes.STATE_CHANGES_WINDOWED_SQL)
    cols = ["window_start", "state", "changes"]
    assert not diff_rows(rows_of(got.toPandas(), cols), rows_of(expected, cols))


def test_windowed_counts_with_the_newest_files_first(spark, data_dir, landing, tmp_path):
    src = f"{data_dir}/sf0.001"
    for part in reversed(range(4)):
        land_parts(src, landing, "task_instances", 4, start=part, stop=part + 1)
        got = streams.state_changes_windowed_stream(spark, landing, run_dir=str(tmp_path / "run"))
    cols = ["window_start", "state", "changes"]
    assert not diff_rows(rows_of(got.toPandas(), cols), rows_of(duckdb_frame(src, changes.STATE_CHANGES_WINDOWED_SQL), cols))


def test_history_stream_goes_on_in_a_new_session(spark, data_dir, landing, tmp_path):
    """A session without a persistent catalog doesn't know the table, only its folder."""
    src = f"{data_dir}/odd"
    copy_table(src, landing, "run_payloads")
    for part in range(2):
        land_parts(src, landing, "task_payloads", 2, order="fetched_at", start=part, stop=part + 1)
        got = streams.task_history_stream(spark, landing, run_dir=str(tmp_path / "run"))
        if part == 0:
            table = next(t.name for t in spark.catalog.listTables() if t.name.startswith("task_history_"))
            spark.sql(f"DROP TABLE {table}")
    assert same(history.history_rows(read_table(spark, src, "run_payloads"), read_table(spark, src, "task_payloads")), got)


def test_history_stream_equals_snapshots(spark, data_dir, landing, tmp_path):
    src = f"{data_dir}/odd"
    copy_table(src, landing, "run_payloads")
    run_dir = str(tmp_path / "run")
    land_parts(src, landing, "task_payloads", 3, order="fetched_at", stop=2)
    streams.task_history_stream(spark, landing, run_dir=run_dir, table="hist_stream_a")
    land_parts(src, landing, "task_payloads", 3, order="fetched_at", start=2)
    got = streams.task_history_stream(spark, landing, run_dir=run_dir, table="hist_stream_a")
    expected = history.history_rows(read_table(spark, src, "run_payloads"), read_table(spark, src, "task_payloads"))
    assert same(expected, got)
    assert same(expected, streams.task_history_stream(spark, landing, run_dir=run_dir, table="hist_stream_a"))


def test_monitor_stream_outbox(spark, data_dir, landing, tmp_path):
    src = f"{data_dir}/sf0.001"
    for name in ("task_failures", "dag_config"):
        copy_table(src, landing, name)
    # The batch form reads the table as one file; the streams read the parts.
    for name in ("dag_runs", "task_instances"):
        land_parts(src, landing, name, 2)
    run_dir = str(tmp_path / "run")
    got = streams.monitor_stream(spark, landing, run_dir=run_dir)
    tabs = [read_table(spark, src, n) for n in ("dag_runs", "task_instances", "task_failures", "dag_config")]
    expected = alerts.monitor_alerts(*tabs)
    assert same(expected, got)
    assert same(expected, streams.monitor_stream(spark, landing, run_dir=run_dir))


def test_quarantine_and_valid_rows_split_the_log(spark, data_dir):
    ti = read_table(spark, f"{data_dir}/odd", "task_instances")
    bad = quality.task_changes_quarantine(ti).select("change_id").distinct()
    good = quality.valid_changes(ti)
    total = current.distinct_changes(ti).count()
    assert bad.count() + good.count() == total
    assert good.join(bad, "change_id").count() == 0
    assert set(good.columns) == set(schemas.TASK_INSTANCES.fieldNames())


def test_merge_recovers_from_an_interrupted_swap(spark, data_dir, tmp_path):
    from flowpulse.operators.current import TASK_KEY
    from flowpulse.streaming.upsert import merge_latest
    ti = read_table(spark, f"{data_dir}/sf0.001", "task_instances")
    table = str(tmp_path / "table")
    day = F.to_date("execution_date")
    first, second = ti.randomSplit([0.5, 0.5], seed=7)
    merge_latest(spark, first, table, TASK_KEY, "exec_day", day, 0)
    # Simulate a swap that died after staging: run the staging step, then lose partitions.
    merge_latest(spark, second, table, TASK_KEY, "exec_day", day, 1)
    staging = f"{table}/_staging/batch=1"
    spark.read.parquet(table).write.parquet(staging)
    import glob
    import shutil
    for part in sorted(glob.glob(f"{table}/exec_day=*"))[:3]:
        shutil.rmtree(part)
    merge_latest(spark, second, table, TASK_KEY, "exec_day", day, 1)
    assert same(current_tasks(ti), spark.read.parquet(table).drop("exec_day"))


def test_monitor_stream_in_several_batches(spark, data_dir, landing, tmp_path):
    src = f"{data_dir}/odd"
    for name in ("task_failures", "dag_config"):
        copy_table(src, landing, name)
    run_dir = str(tmp_path / "run")
    for name in ("dag_runs", "task_instances"):
        land_parts(src, landing, name, 3, stop=1)
    streams.monitor_stream(spark, landing, run_dir=run_dir)
    for name in ("dag_runs", "task_instances"):
        land_parts(src, landing, name, 3, start=1)
    out = streams.monitor_stream(spark, landing, run_dir=run_dir)
    ident = ["alert_type", "dag_id", "execution_date", "task_id"]
    got = {tuple(r) for r in out.select(*ident).collect()}
    assert out.count() == len(got)
    tabs = [read_table(spark, src, n) for n in ("dag_runs", "task_instances", "task_failures", "dag_config")]
    final = {tuple(r) for r in alerts.monitor_alerts(*tabs).select(*ident).collect()}
    assert final == got
    assert streams.monitor_stream(spark, landing, run_dir=run_dir).count() == out.count()


def _forget_last_commit(checkpoint: str) -> None:
    """Make the next start replay the last micro-batch, as after a crash before its commit."""
    import os
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("job", ["running_tasks_stream", "task_instances_current", "monitor_stream",
                                 "task_changes_dedup_stream", "task_history_stream"])
def test_replayed_batch_changes_nothing(spark, data_dir, landing, tmp_path, job):
    src = f"{data_dir}/sf0.001"
    for name in ("task_failures", "dag_config", "run_payloads"):
        copy_table(src, landing, name)
    for name in ("dag_runs", "task_instances", "task_payloads"):
        land_parts(src, landing, name, 2, order="landed_at" if name != "task_payloads" else "fetched_at")
    run_dir = str(tmp_path / "run")
    fn = getattr(streams, job)
    kwargs = {"table": f"hist_replay_{job}"} if job == "task_history_stream" else {}
    first = fn(spark, landing, run_dir=run_dir, **kwargs).toPandas()
    _forget_last_commit(f"{run_dir}/checkpoint")
    again = fn(spark, landing, run_dir=run_dir, **kwargs).toPandas()
    cols = list(first.columns)
    assert not diff_rows(rows_of(first, cols), rows_of(again, cols))
