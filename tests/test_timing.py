"""Critical paths and full pools: small made-up logs with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowpulse import schemas
from flowpulse.operators.timing import pool_saturation, run_critical_path
from flowpulse.plans import batch
from rows import empty, task_rows, ts

NINE = ts("2026-01-15 09:00:00")


def at(minutes):
    return NINE + dt.timedelta(minutes=minutes)


def test_critical_path_goes_back_from_the_last_end(spark):
    def task(name, order, start, end, **more):
        return dict(task_id=name, task_order=order, start_date=start, end_date=end, **more)

    rows = [
        task("a", 1, at(0), at(5)), task("b", 2, at(1), at(8)), task("c", 3, at(2), at(8)),  # b and c end together: c is later in the order
        task("d", 4, at(10), at(20)), task("e", 5, at(7), at(9)), task("f", 3, at(0), None), task("g", 9, at(30), at(25)),
        task("h", 6, at(4), at(20), change_id=1), task("h", 6, at(4), at(6), change_id=90),  # its current row ended early
        task("x", 1, at(0), at(1), dag_id="other"), task("y", 1, at(2), at(3), dag_id="other"),  # same order: not before each other
        task("z", 1, None, at(3), dag_id="nothing")]
    got = [tuple(r)[0:1] + tuple(r)[2:] for r in run_critical_path(task_rows(spark, rows)).orderBy("dag_id", "position").collect()]
    assert got == [("d", 1, "c", 360.0, None), ("d", 2, "d", 600.0, 120.0), ("other", 1, "y", 60.0, None)]
    assert run_critical_path(empty(spark, "task_instances")).collect() == []


def test_path_adds_up_to_its_span(spark, data_dir):
    folder = f"{data_dir}/odd"
    paths = batch.run_critical_path(spark, folder).groupBy("dag_id", "execution_date").agg(
        F.sum("run_seconds").alias("runs"), F.coalesce(F.sum("wait_seconds"), F.lit(0.0)).alias("waits"), F.min_by("task_id", "position").alias("first"),
        F.max_by("task_id", "position").alias("last"), F.count(F.when(F.col("wait_seconds") < 0, 1)).alias("negative"))
    tasks = spark.read.schema(schemas.TASK_INSTANCES).parquet(f"{folder}/task_instances.parquet")
    times = tasks.groupBy("dag_id", "execution_date", "task_id").agg(F.max_by(F.struct("start_date", "end_date"), "change_id").alias("t"))
    key = ["dag_id", "execution_date"]
    spans = (paths.join(times.select(*key, F.col("task_id").alias("first"), F.col("t.start_date").alias("begin")), [*key, "first"])
             .join(times.select(*key, F.col("task_id").alias("last"), F.col("t.end_date").alias("end")), [*key, "last"]))
    off = F.abs(F.timestamp_diff("MICROSECOND", "begin", "end") / 1e6 - F.col("runs") - F.col("waits")) > 1e-3
    assert spans.count() == paths.count() > 100 and spans.where(off | (F.col("negative") > 0)).count() == 0


def slots(spark, *rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schemas.POOL_SLOTS)


def test_levels_of_a_pool(spark):
    def task(name, queued, start, end, **more):
        return dict(task_id=name, pool="p", queued_at=queued, start_date=start, end_date=end, **more)

    rows = [
        task("long", None, at(30), at(150)),  # half of 9:00, all of 10:00, half of 11:00
        task("a", at(-30), at(60), at(75)), task("b", at(60), at(75), at(90)),  # touch at 10:15: one at a time
        task("a", at(0), at(90), at(96), try_number=2),  # a second try doesn't wait for its slot
        task("c", at(70), at(70), at(70)), task("d", at(100), None, None), task("e", at(5), at(4), at(3)),
        task("unknown", at(0), at(10), at(20)) | dict(pool="q"), task("empty", at(0), at(10), at(20)) | dict(pool="none")]
    got = pool_saturation(task_rows(spark, rows), slots(spark, ("p", "x", 1), ("p", "y", 1), ("p", "z", 0), ("none", "x", 0), ("idle", "x", 3)))
    assert {(r.pool, r.hour): (r.slots, round(r.saturated_share, 9), r.peak_queued, round(r.avg_queued, 9)) for r in got.collect()} == {
        ("p", at(-60)): (2, 0.0, 1, 0.5), ("p", at(0)): (2, 0.0, 1, 1.0),
        ("p", at(60)): (2, 0.6, 1, 0.25), ("p", at(120)): (2, 0.0, 0, 0.0)}
    assert pool_saturation(empty(spark, "task_instances"), slots(spark, ("p", "x", 1))).collect() == []
