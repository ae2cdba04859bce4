"""Operators over failure records (one row per failed try)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.operators.tasks import top_by_count

TASK_KEY = ["dag_id", "execution_date", "task_id"]


def last_failure_per_task(task_failures: DataFrame) -> DataFrame:
    """Failure-record count, last fail_id and that record's duration per task instance."""
    return task_failures.groupBy(*TASK_KEY).agg(
        F.count(F.lit(1)).alias("n_failures"), F.max("fail_id").alias("last_fail_id"),
        F.max_by("duration", "fail_id").alias("last_duration"))


last_failure = last_failure_per_task


def task_failure_lookup(failed: DataFrame, task_failures: DataFrame) -> DataFrame:
    """Attach failure-record count and last record to failed instances; none drops the row."""
    return failed.join(last_failure(task_failures), TASK_KEY)


def orphan_failures(task_failures: DataFrame, task_instances: DataFrame) -> DataFrame:
    """Failure records whose task instance appears nowhere in the task log."""
    known = task_instances.select(*TASK_KEY)
    return (task_failures.join(known, TASK_KEY, "left_anti")
            .select("fail_id", "dag_id", "task_id", "execution_date"))


def top_failing_tasks(task_failures: DataFrame, k: int = 20) -> DataFrame:
    counts = task_failures.groupBy("dag_id", "task_id").agg(F.count(F.lit(1)).alias("failures"))
    top = top_by_count(counts, [F.col("failures").desc(), F.col("dag_id"), F.col("task_id")], k)
    return top.select(F.col("rank").cast("int"), "dag_id", "task_id", "failures")


LAST_FAILURE_PER_TASK_SQL = """
SELECT dag_id, execution_date, task_id, count(*) AS n_failures, max(fail_id) AS last_fail_id,
       arg_max_null(duration, fail_id) AS last_duration
FROM task_failures GROUP BY 1, 2, 3
"""

ORPHAN_FAILURES_SQL = """
SELECT fail_id, dag_id, task_id, execution_date FROM task_failures f
WHERE NOT EXISTS (SELECT 1 FROM task_instances t WHERE t.dag_id = f.dag_id
                  AND t.execution_date = f.execution_date AND t.task_id = f.task_id)
"""

TOP_FAILING_TASKS_SQL = """
WITH c AS (SELECT dag_id, task_id, count(*) AS failures FROM task_failures GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, dag_id, task_id) AS INTEGER) AS rank,
       dag_id, task_id, failures FROM c ORDER BY rank LIMIT 20
"""
