"""The monitor kept current as run and task changes land.

Each micro-batch merges its run and task changes into current-state tables
(partitioned by execution day, greatest change_id wins) kept below the run
folder, then evaluates only what the batch can change:

* the gate and run overruns of the DAGs in the batch, from the current runs
  (one row per run);
* gap alerts of those DAGs' gated newest runs, reading only the task
  partitions of those runs' days (dynamic partition pruning on the join);
* failed-task alerts of those DAGs, from the current rows of the task
  instances that have a failure record (records and settings are static).

Each evaluation of a DAG replaces its earlier ones: its alerts go to the
outbox with the number of the micro-batch, which is also noted for the DAG
itself, as it may have no alert any more. Readers take the alerts of each
DAG's latest evaluation, so the result doesn't depend on how the changes are
cut into batches. A replayed batch writes its own folders again. The full
change logs are never re-read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from flowpulse import schemas
from flowpulse.functions.columns import DEFAULT_AS_OF, DEFAULT_BASE_URL, DEFAULT_RECIPIENTS
from flowpulse.operators.alerts import (
    ALERT_COLUMNS, MONITOR_ALERTS_SQL, alerts_union, failed_alerts_of_current, gap_alerts_of_pairs,
    overrun_alerts_of_gate,
)
from flowpulse.operators.current import RUN_KEY, TASK_KEY
from flowpulse.operators.runs import monitor_gate, target_dags
from flowpulse.operators.tasks import adjacent_task_pairs
from flowpulse.streaming.storage import path_exists, read_parquet_if_exists
from flowpulse.streaming.upsert import merge_latest

# Outbox files are laid out as one folder per micro-batch: batch_id=<n>.
OUTBOX_FILES = StructType(list(schemas.ALERTS.fields) + [StructField("batch_id", LongType())])

EVALUATED = StructType([StructField("dag_id", StringType()), StructField("batch_id", LongType())])

# Run and task changes travel in one stream: task columns, the run-only
# columns, and which log a row came from.
CHANGES = StructType(list(schemas.TASK_INSTANCES.fields) + [
    StructField("run_type", StringType()), StructField("external_trigger", BooleanType()),
    StructField("kind", StringType())])

DAY = "exec_day"


def _widen(df: DataFrame, kind: str) -> DataFrame:
    cols = []
    for f in CHANGES.fields:
        if f.name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif f.name in df.columns:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField(DAY, DateType())])
    if path_exists(spark, path):
        return spark.read.schema(full).parquet(path)
    return spark.createDataFrame([], full)


def start_monitor_stream(spark: SparkSession, run_changes: DataFrame, task_changes: DataFrame,
                         task_failures: DataFrame, dag_config: DataFrame, state_path: str,
                         outbox_path: str, checkpoint: str, as_of=DEFAULT_AS_OF,
                         base_url: str = DEFAULT_BASE_URL, recipients=DEFAULT_RECIPIENTS,
                         max_gap_minutes: int = 5, subject_prefix: str = "") -> StreamingQuery:
    """Start the stream over both change logs; it processes what has landed, then stops."""
    changes = _widen(run_changes, "run").unionByName(_widen(task_changes, "task"))
    runs_path, tasks_path = f"{state_path}/runs", f"{state_path}/tasks"
    day = F.to_date("execution_date")

    def evaluate(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (_alerts_for(batch, batch_id).select(*ALERT_COLUMNS).write.mode("overwrite")
             .parquet(f"{outbox_path}/batch_id={batch_id}"))
            (batch.select("dag_id").distinct().write.mode("overwrite")
             .parquet(f"{state_path}/evaluated/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    def _alerts_for(batch: DataFrame, batch_id: int) -> DataFrame:
        run_rows = batch.where(F.col("kind") == "run").select(*schemas.DAG_RUNS.fieldNames())
        task_rows = batch.where(F.col("kind") == "task").select(*schemas.TASK_INSTANCES.fieldNames())
        merge_latest(spark, run_rows, runs_path, RUN_KEY, DAY, day, batch_id)
        merge_latest(spark, task_rows, tasks_path, TASK_KEY, DAY, day, batch_id)
        runs_now = _current(spark, runs_path, schemas.DAG_RUNS)
        tasks_now = _current(spark, tasks_path, schemas.TASK_INSTANCES)
        dags = batch.select("dag_id").distinct()
        cfg = dag_config.join(dags, "dag_id", "left_semi")

        gate = monitor_gate(runs_now.join(dags, "dag_id", "left_semi").drop(DAY), cfg)
        newest = gate.select("dag_id", F.col("latest_execution_date").alias("execution_date")) \
            .withColumn(DAY, day)
        gated = tasks_now.join(newest, ["dag_id", "execution_date", DAY], "left_semi").drop(DAY)
        gaps = gap_alerts_of_pairs(adjacent_task_pairs(gated), as_of, max_gap_minutes, recipients,
                                   subject_prefix)
        overruns = overrun_alerts_of_gate(gate, as_of, recipients, subject_prefix)

        records = task_failures.join(dags, "dag_id", "left_semi")
        recorded = records.select(*TASK_KEY).distinct().withColumn(DAY, day)
        failed_now = target_dags(tasks_now.join(recorded, [*TASK_KEY, DAY], "left_semi").drop(DAY), cfg)
        failures = failed_alerts_of_current(failed_now, records, as_of, base_url, recipients, subject_prefix=subject_prefix)
        return alerts_union(gaps, overruns, failures)

    return (changes.writeStream.foreachBatch(evaluate).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_outbox(spark: SparkSession, outbox_path: str, state_path: str) -> DataFrame:
    """The alerts of each DAG's latest evaluation."""
    latest = (read_parquet_if_exists(spark, f"{state_path}/evaluated", EVALUATED)
              .groupBy("dag_id").agg(F.max("batch_id").alias("batch_id")))
    alerts = read_parquet_if_exists(spark, outbox_path, OUTBOX_FILES)
    return alerts.join(latest, ["dag_id", "batch_id"], "left_semi").select(*ALERT_COLUMNS)


# With every DAG present in the landed changes and all of them in view, the
# outbox equals the monitor pass at as_of.
MONITOR_STREAM_SQL = MONITOR_ALERTS_SQL
