"""Current state from change logs.

The run and task-instance exports are change logs: one row per state change,
``change_id`` larger for later changes, redelivered rows repeated exactly.
The current state of a key is its row with the greatest ``change_id``.

Plan: ``row_number() = 1`` over a window partitioned by the key lets Spark
insert a partial ``WindowGroupLimit`` before the shuffle, so each map task
keeps one row per key it saw and only those cross the network. The key is a
single run or task instance, so partitions are small whatever the skew of
DAGs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_KEY = ("dag_id", "execution_date")
TASK_KEY = ("dag_id", "execution_date", "task_id")


def latest_per_key(df: DataFrame, key, order_col: str = "change_id") -> DataFrame:
    """Row with the greatest ``order_col`` per ``key`` (ties are copies)."""
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_runs(dag_runs: DataFrame) -> DataFrame:
    """One row per (dag_id, execution_date): its latest change."""
    return latest_per_key(dag_runs, RUN_KEY)


def current_tasks(task_instances: DataFrame) -> DataFrame:
    """One row per (dag_id, execution_date, task_id): its latest change."""
    return latest_per_key(task_instances, TASK_KEY)


def distinct_changes(df: DataFrame, columns=None) -> DataFrame:
    """Drop redelivered copies: rows equal in ``change_id`` are identical.

    Because copies are exact, a plain ``distinct()`` over the needed columns
    is the same as one row per change_id; it plans as a hash aggregation
    that de-duplicates map-side, instead of a sort carrying every column.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()
