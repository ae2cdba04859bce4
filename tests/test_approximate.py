"""Approximate results stay inside their stated error against exact computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from flowpulse.operators import durations, landing
from flowpulse.operators.jobs import traceback_near_duplicates
from flowpulse.plans import batch
from flowpulse.sources.tables import read_table


def _rank_ok(values, got, q):
    v = np.sort(np.asarray(values))
    n = len(v)
    ranks = np.nonzero(np.isclose(v, got, rtol=0, atol=1e-9))[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_percentiles_within_rank_error(spark, data_dir, scale):
    ti = read_table(spark, f"{data_dir}/{scale}", "task_instances")
    exact = durations.successful_durations(ti).select("dag_id", "task_id", "duration_seconds").toPandas()
    got = batch.task_duration_percentiles_approx(spark, f"{data_dir}/{scale}").toPandas()
    groups = exact.groupby(["dag_id", "task_id"])["duration_seconds"]
    assert len(got) == groups.ngroups
    for row in got.itertuples():
        vals = groups.get_group((row.dag_id, row.task_id)).values
        assert row.n == len(vals)
        assert _rank_ok(vals, row.p50_seconds, 0.5) and _rank_ok(vals, row.p95_seconds, 0.95)


def test_landing_lag_within_rank_error(spark, data_dir):
    ti = read_table(spark, f"{data_dir}/sf0.01", "task_instances")
    changes = landing.timed_changes(ti).toPandas()
    changes["lag"] = (changes["landed_at"] - changes["event_time"]).dt.total_seconds()
    changes["day"] = changes["event_time"].dt.date
    got = batch.landing_lag_approx(spark, f"{data_dir}/sf0.01").toPandas()
    for row in got.itertuples():
        vals = changes.loc[changes["day"] == row.day, "lag"].values
        assert row.n == len(vals)
        assert _rank_ok(vals, row.p50_lag_seconds, 0.5) and _rank_ok(vals, row.p99_lag_seconds, 0.99)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_distinct_counts_within_five_percent(spark, data_dir, scale):
    ti = read_table(spark, f"{data_dir}/{scale}", "task_instances").toPandas()
    exact = ti.groupby("dag_id").agg(t=("task_id", "nunique"), r=("execution_date", "nunique"))
    got = batch.distinct_counts_approx(spark, f"{data_dir}/{scale}").toPandas().set_index("dag_id")
    assert set(got.index) == set(exact.index)
    for dag, row in exact.iterrows():
        for approx, true in ((got.at[dag, "approx_tasks"], row.t), (got.at[dag, "approx_runs"], row.r)):
            if true < 100:
                assert approx == true
            else:
                assert abs(approx - true) <= 0.05 * true


def test_traceback_clusters_cover_every_failure(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    clusters = batch.traceback_near_duplicates(spark, folder).toPandas()
    failed = read_table(spark, folder, "job_results").where("traceback IS NOT NULL").count()
    assert clusters["failures"].sum() == failed
    assert clusters["cluster_id"].is_unique
    assert len(clusters) < failed


def test_traceback_template_masks_ids_paths_and_numbers(spark):
    from flowpulse.operators.jobs import traceback_template
    # made-up tracebacks that differ only in ids, paths and numbers
    a = ("Traceback (most recent call last):\n  File \"/opt/a/x.py\", line 12, in run\n"
         "org.apache.spark.SparkException: Task 370 in stage 79.0 failed (TID 42793)\n"
         "\tat org.apache.spark.scheduler.run(DAGScheduler.scala:1172)")
    b = ("Traceback (most recent call last):\n  File \"/srv/b/y.py\", line 99, in run\n"
         "org.apache.spark.SparkException: Task 12 in stage 3.0 failed (TID 7)\n"
         "\tat org.apache.spark.storage.compute(BlockManager.scala:25)")
    df = spark.createDataFrame(pd.DataFrame({"traceback": [a, b]}))
    t = [r[0] for r in df.select(traceback_template()).collect()]
    assert t[0] == t[1]


def test_traceback_clusters_are_kinds_of_failure(spark):
    """Made-up tracebacks: those of one kind differ in names, ids, paths, numbers, frames or causes only."""
    def trace(last, frames="\tat org.example.Job.run(Job.scala:12)"):
        return f'Traceback (most recent call last):\n  File "/opt/x.py", line 3, in execute\n{last}\n{frames}'

    kinds = [
        [trace("org.example.SparkException: Unable to fetch table archive_shipments"), trace("org.example.SparkException: Unable to fetch table orders"),
         trace("org.example.SparkException: Unable to fetch table  sales.orders_2", "\tat other.Place.go(Place.java:1)\n\t... 9 more")],
        [trace("java.io.FileNotFoundException: File does not exist: /data/a/part-1.parquet"),
         trace("java.io.FileNotFoundException: File does not exist: /data/b/c/part-22.parquet", "Caused by: java.lang.Exception: x")],
        [trace("java.lang.OutOfMemoryError: Java heap space")],
        [trace("org.example.SparkException: Task 3 failed in stage_one after 2.5 s"), trace("org.example.SparkException: Task 44 failed in stage_two after 9 s")]]
    rows = [(i, k, text) for k, kind in enumerate(kinds) for i, text in enumerate(kind, 10 * k)]
    jobs = spark.createDataFrame(rows, "result_id long, kind int, traceback string").selectExpr(
        "*", "'d' AS dag_id", "timestamp_ntz'2026-01-15 00:00:00' AS finished_at")
    got = {r.example_result_id: r.failures for r in traceback_near_duplicates(jobs).collect()}
    assert got == {10 * k: len(kind) for k, kind in enumerate(kinds)}
