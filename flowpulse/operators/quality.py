"""Consistency checks between the exports and validation of change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.functions.columns import KNOWN_STATES, norm_state
from flowpulse.operators.current import current_runs, current_tasks, distinct_changes

RUN = ["dag_id", "execution_date"]


def run_state_mismatch(dag_runs: DataFrame, task_instances: DataFrame) -> DataFrame:
    """Runs whose final state disagrees with their current task states.

    A 'success' run with a failed or upstream_failed task, or a 'failed' run
    whose tasks all succeeded.
    """
    s = norm_state()
    tasks = current_tasks(task_instances).groupBy(*RUN).agg(
        F.count(F.when(s.isin("failed", "upstream_failed"), 1)).alias("failed_tasks"),
        F.count(F.when(s == "success", 1)).alias("ok_tasks"),
        F.count(F.lit(1)).alias("total_tasks"))
    runs = current_runs(dag_runs).select(*RUN, F.col("state").alias("run_state"))
    rs = norm_state("run_state")
    bad = (((rs == "success") & (F.col("failed_tasks") > 0))
           | ((rs == "failed") & (F.col("ok_tasks") == F.col("total_tasks"))))
    return (runs.join(tasks, RUN).where(F.coalesce(bad, F.lit(False)))
            .select(*RUN, "run_state", "failed_tasks", "total_tasks"))


def runs_missing_from_export(task_instances: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Runs that have task rows but no run row: least run_id and distinct task count."""
    per_run = (task_instances.select(*RUN, "task_id", "run_id")
               .groupBy(*RUN, "task_id").agg(F.min("run_id").alias("run_id"))
               .groupBy(*RUN).agg(F.min("run_id").alias("run_id"),
                                  F.count(F.lit(1)).alias("task_instances")))
    return per_run.join(dag_runs.select(*RUN), RUN, "left_anti")


def incomplete_runs(dag_runs: DataFrame, task_instances: DataFrame) -> DataFrame:
    """Successful runs that recorded fewer distinct tasks than their DAG's task list, or none at all."""
    expected = task_instances.groupBy("dag_id").agg(F.max("task_order").alias("tasks_expected"))
    seen = (task_instances.select(*RUN, "task_id").distinct()
            .groupBy(*RUN).agg(F.count(F.lit(1)).alias("tasks_seen")))
    ok_runs = current_runs(dag_runs).where(norm_state() == "success").select(*RUN)
    return (ok_runs.join(seen, RUN, "left").join(expected, "dag_id")
            .withColumn("tasks_seen", F.coalesce("tasks_seen", F.lit(0)))
            .where(F.col("tasks_seen") < F.col("tasks_expected"))
            .select(*RUN, "tasks_seen", "tasks_expected"))


def config_coverage(dag_config: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """DAGs running without settings ('no_config') and settings without runs ('no_runs')."""
    run_dags = dag_runs.select("dag_id").distinct()
    cfg_dags = dag_config.select("dag_id").distinct()
    return (run_dags.join(cfg_dags, "dag_id", "left_anti").withColumn("issue", F.lit("no_config"))
            .unionByName(cfg_dags.join(run_dags, "dag_id", "left_anti")
                         .withColumn("issue", F.lit("no_runs"))))


RULE_COLUMNS = ["change_id", "state", "start_date", "end_date", "try_number", "max_retries"]


def change_violations(task_instances: DataFrame, columns=None) -> DataFrame:
    """Distinct change rows with an array ``reasons`` of the rules each breaks."""
    s = norm_state()
    start, end = F.col("start_date"), F.col("end_date")
    rules = [
        ("unknown_state", s.isNull() | ~s.isin(*KNOWN_STATES)),
        ("end_before_start", start.isNotNull() & end.isNotNull() & (end < start)),
        ("end_without_start", end.isNotNull() & start.isNull()),
        ("bad_try_number", (F.col("try_number") < 0) | (F.col("try_number") > F.col("max_retries") + 1)),
        ("open_final_state", s.isin("success", "failed") & end.isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]),
                       lambda x: x.isNotNull())
    return distinct_changes(task_instances, columns).withColumn("reasons", reasons)


def broken(judged: DataFrame) -> DataFrame:
    """One row per (change_id, reason) for every rule that a change breaks; ``judged`` comes from ``change_violations``."""
    return judged.where(F.size("reasons") > 0).select("change_id", F.explode("reasons").alias("reason"))


def unbroken(judged: DataFrame) -> DataFrame:
    """The changes that break no rule, without the reasons."""
    return judged.where(F.size("reasons") == 0).drop("reasons")


def task_changes_quarantine(task_instances: DataFrame) -> DataFrame:
    """One row per (change_id, reason) for every rule a change row breaks."""
    return broken(change_violations(task_instances, RULE_COLUMNS))


def valid_changes(task_instances: DataFrame) -> DataFrame:
    """Distinct change rows that break no rule, with the input columns."""
    return unbroken(change_violations(task_instances))


RUN_STATE_MISMATCH_SQL = """
WITH cr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date
            ORDER BY change_id DESC) AS rn FROM dag_runs) WHERE rn = 1)
, ct AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id
            ORDER BY change_id DESC) AS rn FROM task_instances) WHERE rn = 1)
, t AS (SELECT dag_id, execution_date,
          count(*) FILTER (WHERE lower(trim(state)) IN ('failed', 'upstream_failed')) AS failed_tasks,
          count(*) FILTER (WHERE lower(trim(state)) = 'success') AS ok, count(*) AS total_tasks
        FROM ct GROUP BY 1, 2)
SELECT cr.dag_id, cr.execution_date, cr.state AS run_state, t.failed_tasks, t.total_tasks
FROM cr JOIN t ON t.dag_id = cr.dag_id AND t.execution_date = cr.execution_date
WHERE (lower(trim(cr.state)) = 'success' AND t.failed_tasks > 0)
   OR (lower(trim(cr.state)) = 'failed' AND t.ok = t.total_tasks)
"""

RUNS_MISSING_FROM_EXPORT_SQL = """
SELECT dag_id, execution_date, min(run_id) AS run_id, count(DISTINCT task_id) AS task_instances
FROM task_instances t
WHERE NOT EXISTS (SELECT 1 FROM dag_runs r WHERE r.dag_id = t.dag_id AND r.execution_date = t.execution_date)
GROUP BY 1, 2
"""

INCOMPLETE_RUNS_SQL = """
WITH cr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date
            ORDER BY change_id DESC) AS rn FROM dag_runs) WHERE rn = 1)
, e AS (SELECT dag_id, max(task_order) AS tasks_expected FROM task_instances GROUP BY 1)
, s AS (SELECT dag_id, execution_date, count(DISTINCT task_id) AS tasks_seen FROM task_instances GROUP BY 1, 2)
SELECT cr.dag_id, cr.execution_date, coalesce(s.tasks_seen, 0) AS tasks_seen, e.tasks_expected
FROM cr LEFT JOIN s ON s.dag_id = cr.dag_id AND s.execution_date = cr.execution_date
JOIN e ON e.dag_id = cr.dag_id
WHERE lower(trim(cr.state)) = 'success' AND coalesce(s.tasks_seen, 0) < e.tasks_expected
"""

CONFIG_COVERAGE_SQL = """
SELECT DISTINCT dag_id, 'no_config' AS issue FROM dag_runs WHERE dag_id NOT IN (SELECT dag_id FROM dag_config)
UNION ALL
SELECT DISTINCT dag_id, 'no_runs' FROM dag_config WHERE dag_id NOT IN (SELECT dag_id FROM dag_runs)
"""

TASK_CHANGES_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM task_instances)
, r AS (
  SELECT change_id, 'unknown_state' AS reason FROM d
   WHERE state IS NULL OR lower(trim(state)) NOT IN
     ('queued', 'running', 'up_for_retry', 'success', 'failed', 'upstream_failed')
  UNION ALL SELECT change_id, 'end_before_start' FROM d
   WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date < start_date
  UNION ALL SELECT change_id, 'end_without_start' FROM d WHERE end_date IS NOT NULL AND start_date IS NULL
  UNION ALL SELECT change_id, 'bad_try_number' FROM d WHERE try_number < 0 OR try_number > max_retries + 1
  UNION ALL SELECT change_id, 'open_final_state' FROM d
   WHERE lower(trim(state)) IN ('success', 'failed') AND end_date IS NULL)
SELECT change_id, reason FROM r
"""
