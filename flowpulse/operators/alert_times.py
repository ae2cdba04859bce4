"""When each monitor alert was raised and resolved, over all passes of the monitor at once.

A pass sees the rows that have landed by then. So a row counts from one pass on, up to the pass that sees a
later change, and every condition of the monitor holds over intervals of pass numbers. Joins intersect
these intervals and a window merges them; no pass is run one by one.
"""

from __future__ import annotations

import datetime as dt
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.columns import DEFAULT_AS_OF, US_PER_MINUTE, micros_between, minutes_between, norm_state, ts_lit
from flowpulse.operators.alerts import ALERT_IDENTITY
from flowpulse.operators.current import RUN_KEY, TASK_KEY
from flowpulse.operators.runs import budget_lookup, not_succeeded, target_dags
from flowpulse.operators.tasks import run_tasks

FIRST_PASS = dt.datetime(2026, 3, 1)


class Passes:
    """The monitor's passes, numbered from 0: one every ``minutes`` from ``first`` to ``last``, both included."""

    def __init__(self, first, last, minutes: int = 5):
        first, last = (dt.datetime.fromisoformat(t) if isinstance(t, str) else t for t in (first, last))
        self.first, self.minutes, self.count = first, minutes, (last - first) // dt.timedelta(minutes=minutes) + 1

    def since_first(self, time) -> Column:
        return micros_between(ts_lit(self.first), time) / (self.minutes * US_PER_MINUTE)

    def seeing(self, time) -> Column:
        """The first pass at ``time`` or later."""
        return F.greatest(F.ceil(self.since_first(time)), F.lit(0)).cast("int")

    def after(self, time) -> Column:
        """The first pass later than ``time``."""
        return F.greatest(F.floor(self.since_first(time)) + 1, F.lit(0)).cast("int")

    def time(self, number: str) -> Column:
        return F.timestamp_add("MINUTE", F.col(number) * self.minutes, ts_lit(self.first))

    def each(self, spans: DataFrame, changes: DataFrame) -> DataFrame:
        """``spans`` with a row for every pass from ``begin`` to ``end``, both included, as ``begin``."""
        return spans.withColumn("begin", F.explode(F.sequence("begin", "end")))


def current_during(changes: DataFrame, key, passes: Passes) -> DataFrame:
    """The changes that are some pass's current row of their key, with the passes ``begin`` to ``end`` (not included) that see it so.

    A change that lands after a later one is never current.
    """
    landed = changes.withColumn("begin", passes.seeing("landed_at")).where(F.col("begin") < passes.count)
    order = Window.partitionBy(*key).orderBy("begin", F.desc("change_id"))
    before = F.max("change_id").over(order.rowsBetween(Window.unboundedPreceding, -1))
    current = landed.withColumn("before", before).where(F.col("before").isNull() | (F.col("change_id") > F.col("before"))).drop("before")
    return current.withColumn("end", F.coalesce(F.lead("begin").over(Window.partitionBy(*key).orderBy("begin")), F.lit(passes.count)))


def overlapping(one: DataFrame, two: DataFrame, on) -> DataFrame:
    """Pairs of rows that agree in ``on``, with the passes ``begin`` to ``end`` that both cover."""
    two = two.withColumnsRenamed({"begin": "begin_2", "end": "end_2"})
    return (one.join(two, on).withColumns({"begin": F.greatest("begin", "begin_2"), "end": F.least("end", "end_2")})
            .where(F.col("begin") < F.col("end")).drop("begin_2", "end_2"))


def newest_runs(runs: DataFrame, passes: Passes) -> DataFrame:
    """For each DAG the newest execution date (``latest``) and the newest that is no backfill (``scheduled``), by passes.

    ``runs`` come from ``current_during``. Their dates are reduced to one row for each DAG and pass before
    the window over a DAG, so it never has more rows than there are passes.
    """
    backfill, key = F.col("run_type") == "backfill", Window.partitionBy(*RUN_KEY)
    runs = runs.withColumn("retyped", F.min(backfill).over(key) != F.max(backfill).over(key))
    date, none = F.col("execution_date"), F.lit(None).cast("timestamp_ntz")
    lasting = runs.select("dag_id", "begin", date.alias("latest"), F.when(~F.col("retyped") & ~backfill, date).alias("scheduled"), none.alias("briefly"))
    # A run that turns into a backfill, or was one, counts pass by pass.
    brief = (passes.each(runs.where(F.col("retyped") & ~backfill).select("dag_id", "begin", "end", date.alias("date")), runs)
             .select("dag_id", "begin", none, none, F.when(F.col("begin") < F.col("end"), F.col("date"))))
    by_pass = lasting.union(brief).groupBy("dag_id", "begin").agg(*(F.max(c).alias(c) for c in ("latest", "scheduled", "briefly")))

    order = Window.partitionBy("dag_id").orderBy("begin")
    newest = by_pass.select("dag_id", "begin", F.max("latest").over(order).alias("latest"),
                            F.greatest(F.max("scheduled").over(order), "briefly").alias("scheduled"))
    dates = F.struct("latest", "scheduled")
    changed = newest.withColumn("before", F.lag(dates).over(order)).where(~F.col("before").eqNullSafe(dates)).drop("before")
    return changed.withColumn("end", F.coalesce(F.lead("begin").over(order), F.lit(passes.count))).where(F.col("begin") < F.col("end"))


def late_starts(changes: DataFrame, passes: Passes, max_gap_minutes: int) -> DataFrame:
    """The tasks that started over ``max_gap_minutes`` after the end of the one before them, by passes.

    ``changes`` come from ``current_during``. Which task comes before depends on what has landed, so each
    run's changes are gone through in order; a run has no more tasks than its DAG.
    """
    limit, last = dt.timedelta(minutes=max_gap_minutes), passes.count

    def is_late(task: dict, before: dict) -> bool:
        return bool(task["start_date"] and before["end_date"]) and task["start_date"] - before["end_date"] > limit

    def late(run: pa.Table) -> pa.Table:
        tasks, since, found = {}, {}, []
        for begin, changed in groupby(run.sort_by("begin").to_pylist(), key=lambda row: row["begin"]):
            tasks.update((row["task_id"], row) for row in changed)
            order = sorted(tasks.values(), key=lambda row: (row["task_order"], row["task_id"]))
            now = {task["task_id"] for before, task in pairwise(order) if is_late(task, before)}
            found += [(task, since.pop(task), begin) for task in since.keys() - now]
            since |= {task: begin for task in now - since.keys()}
        found += [(task, begin, last) for task, begin in since.items()]
        task, begin, end = zip(*found) if found else ((), (), ())
        return pa.table([*(pa.array([run.column(c)[0].as_py()] * len(found), run.schema.field(c).type) for c in RUN_KEY),
                         pa.array(task, pa.string()), pa.array(begin, pa.int32()), pa.array(end, pa.int32())], [*TASK_KEY, "begin", "end"])

    return changes.select(*TASK_KEY, "task_order", "start_date", "end_date", "begin").groupBy(*RUN_KEY).applyInArrow(
        late, "dag_id string, execution_date timestamp_ntz, task_id string, begin int, end int")


def merged(intervals: DataFrame, key) -> DataFrame:
    """One row for each unbroken stretch of passes that the intervals of a key cover."""
    order = Window.partitionBy(*key).orderBy("begin")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("begin") > before, F.lit(True)).cast("int")
    return (intervals.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*key, "stretch").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("stretch"))


def alert_resolution(dag_runs: DataFrame, task_instances: DataFrame, task_failures: DataFrame, dag_config: DataFrame,
                     first_pass=FIRST_PASS, as_of=DEFAULT_AS_OF, max_gap_minutes: int = 5) -> DataFrame:
    """From when to when the monitor raised each alert: the first pass with it, and the first later pass without it.

    Each pass raises what ``alerts.monitor_alerts`` gives for the runs and task changes that have landed by
    then. An alert that comes back has a further row; one that the last pass still raises isn't resolved.
    """
    passes = Passes(first_pass, as_of)
    runs = current_during(target_dags(dag_runs, dag_config), RUN_KEY, passes)
    unfinished = runs.where(not_succeeded()).select("dag_id", F.col("execution_date").alias("scheduled"), "begin", "end")
    gated = overlapping(newest_runs(runs, passes), unfinished, ["dag_id", "scheduled"]).select(
        "dag_id", F.col("latest").alias("execution_date"), "begin", "end")

    due = F.timestamp_add("MINUTE", F.col("max_minutes"), F.col("execution_date"))
    overruns = (budget_lookup(gated, dag_config).where("max_minutes <> 0").withColumn("begin", F.greatest("begin", passes.after(due)))
                .where("begin < end").select(F.lit("run_overrun").alias("alert_type"), *RUN_KEY, F.lit(None).cast("string").alias("task_id"), "begin", "end"))

    gated_tasks = run_tasks(task_instances, gated.select(*RUN_KEY).distinct())
    late = late_starts(current_during(gated_tasks, TASK_KEY, passes), passes, max_gap_minutes)
    gaps = overlapping(late, gated, [*RUN_KEY]).select(F.lit("task_gap"), *TASK_KEY, "begin", "end")

    records = task_failures.groupBy(*TASK_KEY).agg(F.count("*").alias("n_failures"))
    recorded = target_dags(task_instances, dag_config).join(records, [*TASK_KEY])
    failed = current_during(recorded, TASK_KEY, passes).where((norm_state() == "failed") & (F.col("n_failures") > F.col("max_retries"))).select(
        F.lit("task_failed"), *TASK_KEY, "begin", "end")

    found = merged(overruns.union(gaps).union(failed), ALERT_IDENTITY)
    resolved = F.when(F.col("end") < passes.count, passes.time("end"))
    return (found.withColumns({"raised_at": passes.time("begin"), "resolved_at": resolved})
            .select(*ALERT_IDENTITY, "raised_at", "resolved_at", minutes_between("raised_at", "resolved_at").alias("minutes_to_resolution")))
