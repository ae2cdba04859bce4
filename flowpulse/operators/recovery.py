"""After failures: what to run again, what happened, and which errors are worth a retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.columns import hours_between, minutes_between, norm_state
from flowpulse.operators.current import RUN_KEY, TASK_KEY, current_runs, current_tasks
from flowpulse.operators.jobs import traceback_signature
from flowpulse.operators.sequence import position


def rerun_plan(dag_runs: DataFrame, task_instances: DataFrame) -> DataFrame:
    """For each failed run the task to restart from, how many tasks must run again and how long that should take.

    A DAG's runs are to be repeated in the order of their dates (``rerun_order``). A task takes as long as
    its successful instances do on average; tasks that never succeeded are counted in ``unknown_tasks``.
    """
    failed_runs = current_runs(dag_runs).where(norm_state() == "failed").select(*RUN_KEY)
    tasks = current_tasks(task_instances)
    state = norm_state()
    usual = tasks.where(state == "success").groupBy("dag_id", "task_id").agg(F.avg(minutes_between("start_date", "end_date")).alias("minutes"))
    again = tasks.where(state.isin("failed", "upstream_failed")).join(failed_runs, [*RUN_KEY], "left_semi").select(*TASK_KEY, "task_order")
    plan = again.join(usual, ["dag_id", "task_id"], "left").groupBy(*RUN_KEY).agg(
        F.min(F.struct("task_order", "task_id"))["task_id"].alias("restart_from"), F.count("*").alias("tasks_to_run"),
        F.count(F.when(F.col("minutes").isNull(), 1)).alias("unknown_tasks"), F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("expected_minutes"))
    return position(plan, ["dag_id"], ["execution_date"], "rerun_order").select(
        *RUN_KEY, F.col("rerun_order").cast("int").alias("rerun_order"), "restart_from", "tasks_to_run", "unknown_tasks", "expected_minutes")


def incident_report(dag_runs: DataFrame, task_instances: DataFrame, task_failures: DataFrame, job_results: DataFrame,
                    dag_config: DataFrame) -> DataFrame:
    """Each failed run with its owner, first failed task, that task's error, blocked tasks and the DAG's next success.

    The error is the exception class of the task's last job try with a traceback.
    """
    order = Window.partitionBy("dag_id").orderBy(F.desc("execution_date")).rowsBetween(Window.unboundedPreceding, -1)
    succeeded = F.when(norm_state() == "success", F.struct("end_date"))
    incidents = (current_runs(dag_runs).withColumn("recovered_at", F.last(succeeded, ignorenulls=True).over(order)["end_date"])
                 .where(norm_state() == "failed").select(*RUN_KEY, "recovered_at"))

    state = norm_state()
    tasks = current_tasks(task_instances.join(incidents, [*RUN_KEY], "left_semi")).groupBy(*RUN_KEY).agg(
        F.min(F.when(state == "failed", F.struct(F.col("end_date").isNull(), "end_date", "task_order", "task_id"))).alias("first"),
        F.count(F.when(state == "upstream_failed", 1)).alias("blocked_tasks"))
    tries = task_failures.groupBy(*RUN_KEY).agg(F.count("*").alias("failed_tries"))
    errors = (job_results.where("traceback is not null").groupBy("dag_id", "execution_date", F.col("task_id").alias("failed_task"))
              .agg(F.max_by(traceback_signature(), F.struct("finished_at", "result_id")).alias("error")))
    none = F.lit(0)
    return (incidents.join(tasks, [*RUN_KEY], "left").join(tries, [*RUN_KEY], "left").withColumn("failed_task", F.col("first.task_id"))
            .join(errors, [*RUN_KEY, "failed_task"], "left").join(dag_config.select("dag_id", "owner"), "dag_id", "left")
            .select(*RUN_KEY, "owner", "failed_task", F.col("first.end_date").alias("failed_at"), "error",
                    F.coalesce("failed_tries", none).alias("failed_tries"), F.coalesce("blocked_tasks", none).alias("blocked_tasks"), "recovered_at"))


def retry_value_by_error(job_results: DataFrame) -> DataFrame:
    """For each kind of job error how often the next try succeeded, and the hours that these tries took.

    A next try counts only for the error directly before it.
    """
    order = Window.partitionBy(*TASK_KEY).orderBy("started_at", "result_id")
    following = F.lead(F.struct(F.col("traceback").isNull().alias("ok"), hours_between("started_at", "finished_at").alias("hours"))).over(order)
    failed = job_results.withColumn("next", following).where("traceback is not null")
    counts = failed.groupBy(traceback_signature().alias("signature")).agg(
        F.count("*").alias("failed_tries"), F.count("next").alias("retried"), F.count(F.when(F.col("next.ok"), 1)).alias("helped"),
        F.coalesce(F.sum("next.hours"), F.lit(0.0)).alias("retry_hours"))
    return counts.select("signature", "failed_tries", "retried", "helped", F.try_divide("helped", "retried").alias("help_share"), "retry_hours")


CURRENT_SQL = """
WITH runs AS (SELECT *, lower(trim(state)) AS s FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date ORDER BY change_id DESC) AS rn FROM dag_runs) WHERE rn = 1)
, tasks AS (SELECT *, lower(trim(state)) AS s FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id ORDER BY change_id DESC) AS rn FROM task_instances) WHERE rn = 1)
"""

RERUN_PLAN_SQL = CURRENT_SQL + """
, usual AS (SELECT dag_id, task_id, avg((epoch_us(end_date) - epoch_us(start_date)) / 60000000.0) AS m FROM tasks
            WHERE s = 'success' AND start_date IS NOT NULL AND end_date IS NOT NULL GROUP BY 1, 2)
, p AS (SELECT t.dag_id, t.execution_date, first(t.task_id ORDER BY t.task_order, t.task_id) AS restart_from, count(*) AS tasks_to_run,
               count(*) FILTER (WHERE u.m IS NULL) AS unknown_tasks, coalesce(sum(u.m), 0) AS expected_minutes
        FROM tasks t JOIN runs r ON r.dag_id = t.dag_id AND r.execution_date = t.execution_date AND r.s = 'failed'
        LEFT JOIN usual u ON u.dag_id = t.dag_id AND u.task_id = t.task_id
        WHERE t.s IN ('failed', 'upstream_failed') GROUP BY 1, 2)
SELECT dag_id, execution_date, CAST(row_number() OVER (PARTITION BY dag_id ORDER BY execution_date) AS INTEGER) AS rerun_order,
       restart_from, tasks_to_run, unknown_tasks, expected_minutes FROM p
"""

SIGNATURES_SQL = """
  SELECT j.*, (SELECT split_part(l, ': ', 1) FROM (SELECT unnest(string_split(traceback, chr(10))) AS l, generate_subscripts(string_split(traceback, chr(10)), 1) AS i)
               WHERE NOT regexp_matches(l, '^\\s') AND NOT starts_with(l, 'Traceback') AND contains(l, ': ') ORDER BY i LIMIT 1) AS signature
  FROM job_results j"""

INCIDENT_REPORT_SQL = CURRENT_SQL + f"""
, j AS ({SIGNATURES_SQL} WHERE traceback IS NOT NULL)
, f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date ORDER BY end_date NULLS LAST, task_order, task_id) AS k
                       FROM tasks WHERE s = 'failed') WHERE k = 1)
SELECT r.dag_id, r.execution_date, c.owner, f.task_id AS failed_task, f.end_date AS failed_at,
       (SELECT signature FROM j WHERE j.dag_id = f.dag_id AND j.execution_date = f.execution_date AND j.task_id = f.task_id
        ORDER BY finished_at DESC, result_id DESC LIMIT 1) AS error,
       (SELECT count(*) FROM task_failures x WHERE x.dag_id = r.dag_id AND x.execution_date = r.execution_date) AS failed_tries,
       (SELECT count(*) FROM tasks x WHERE x.dag_id = r.dag_id AND x.execution_date = r.execution_date AND x.s = 'upstream_failed') AS blocked_tasks,
       (SELECT end_date FROM runs x WHERE x.dag_id = r.dag_id AND x.execution_date > r.execution_date AND x.s = 'success'
        ORDER BY x.execution_date LIMIT 1) AS recovered_at
FROM runs r LEFT JOIN f ON f.dag_id = r.dag_id AND f.execution_date = r.execution_date LEFT JOIN dag_config c ON c.dag_id = r.dag_id
WHERE r.s = 'failed'
"""

RETRY_VALUE_BY_ERROR_SQL = f"""
WITH t AS (
  SELECT signature, traceback, lead(traceback) OVER w AS next_traceback, lead(result_id) OVER w AS next_id,
         lead(epoch_us(finished_at) - epoch_us(started_at)) OVER w AS us
  FROM ({SIGNATURES_SQL}) WINDOW w AS (PARTITION BY dag_id, execution_date, task_id ORDER BY started_at, result_id))
SELECT signature, count(*) AS failed_tries, count(next_id) AS retried, count(*) FILTER (WHERE next_id IS NOT NULL AND next_traceback IS NULL) AS helped,
       count(*) FILTER (WHERE next_id IS NOT NULL AND next_traceback IS NULL) / nullif(count(next_id), 0) AS help_share,
       coalesce(sum(us), 0) / 3600000000.0 AS retry_hours
FROM t WHERE traceback IS NOT NULL GROUP BY 1
"""
