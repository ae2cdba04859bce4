"""Groups of tasks that keep failing in the same runs."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.operators.current import RUN_KEY


def tasks_failing_together(task_failures: DataFrame, min_runs: int = 3, min_percent: float = 1) -> DataFrame:
    """Tasks of a DAG that fail in the same runs, where no further task fails in all of these runs too.

    A group must occur in ``min_runs`` runs and in ``min_percent`` of the DAG's runs with a failure.
    ``confidence`` is the share of the runs in which the group's most often failing task fails. Tasks that
    always fail together are one item of the search, so that a long chain of them has no subsets.
    """
    failed = task_failures.select(*RUN_KEY, "task_id").distinct()
    runs_hash = F.sum(F.xxhash64("execution_date").cast("decimal(38,0)"))
    alike = failed.groupBy("dag_id", "task_id").agg(F.count("*").alias("runs"), runs_hash.alias("same")).where(F.col("runs") >= min_runs)
    items = (alike.groupBy("dag_id", "runs", "same").agg(F.sort_array(F.collect_list("task_id")).alias("tasks"))
             .select("dag_id", "runs", "tasks", F.col("tasks")[0].alias("task_id"), F.xxhash64("dag_id", F.col("tasks")[0]).alias("item")).checkpoint())

    sets = failed.join(items, ["dag_id", "task_id"]).groupBy(*RUN_KEY).agg(F.collect_list("item").alias("items")).checkpoint()
    support = min(1.0, (min_runs - 0.5) / max(sets.count(), 1))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(sets).freqItemsets.select(F.sort_array("items").alias("items"), "freq").checkpoint()
    # A set isn't a group if one with another item occurs as often.
    smaller = found.where(F.size("items") > 1).select("freq", F.explode("items").alias("left_out"), "items").select(
        F.array_remove("items", F.col("left_out")).alias("items"), "freq").distinct()
    groups = found.join(smaller, ["items", "freq"], "left_anti").select("items", "freq", F.explode("items").alias("item"))

    dag_runs = failed.select(*RUN_KEY).distinct().groupBy("dag_id").agg(F.count("*").alias("failed_runs"))
    named = groups.join(items, "item").groupBy("dag_id", "items", "freq").agg(
        F.sort_array(F.flatten(F.collect_list("tasks"))).alias("tasks"), F.max("runs").alias("most"))
    return (named.where(F.size("tasks") > 1).join(dag_runs, "dag_id").where(100 * F.col("freq") >= min_percent * F.col("failed_runs"))
            .select("dag_id", "tasks", F.col("freq").alias("runs"), (F.col("freq") / F.col("most")).alias("confidence")))
