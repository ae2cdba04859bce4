"""How change rows land: delays between a change and its arrival, and cardinalities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpulse.functions.columns import event_time, seconds_between
from flowpulse.operators.current import distinct_changes


def timed_changes(task_instances: DataFrame) -> DataFrame:
    """Distinct change rows with an event time (end, else start, else queue time)."""
    cols = ["change_id", "queued_at", "start_date", "end_date", "landed_at"]
    return (distinct_changes(task_instances, cols).withColumn("event_time", event_time())
            .where(F.col("event_time").isNotNull()))


def landing_lag_approx(task_instances: DataFrame, accuracy: int = 10000) -> DataFrame:
    lag = seconds_between("event_time", "landed_at")
    return (timed_changes(task_instances).withColumn("lag", lag)
            .groupBy(F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("p"))
            .select("day", "n", F.col("p")[0].alias("p50_lag_seconds"),
                    F.col("p")[1].alias("p99_lag_seconds")))


def late_change_counts(task_instances: DataFrame, late_after_hours: int = 1) -> DataFrame:
    late = F.col("landed_at") > F.timestamp_add("HOUR", F.lit(late_after_hours), F.col("event_time"))
    return (timed_changes(task_instances).groupBy(F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"), F.count(F.when(late, 1)).alias("late_changes"))
            .withColumn("late_share", F.col("late_changes") / F.col("changes")))


def distinct_counts_approx(task_instances: DataFrame, entries_log2: int = 14) -> DataFrame:
    """Approximate distinct task ids and execution dates per DAG, by one pass of theta sketches.

    A sketch keeps up to 2**``entries_log2`` hashes: counts below that are exact, larger ones have a
    relative error of about 0.8 %.
    """
    def estimate(column: str) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(column).cast("string"), entries_log2))
    return task_instances.groupBy("dag_id").agg(estimate("task_id").alias("approx_tasks"),
                                                estimate("execution_date").alias("approx_runs"))


LATE_CHANGE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) *, coalesce(end_date, start_date, queued_at) AS ev
           FROM task_instances)
SELECT CAST(ev AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE landed_at > ev + INTERVAL 1 HOUR) AS late_changes,
       (count(*) FILTER (WHERE landed_at > ev + INTERVAL 1 HOUR))::DOUBLE / count(*) AS late_share
FROM d WHERE ev IS NOT NULL GROUP BY 1
"""
