"""Live watch for deadlines, budgets and tasks that don't start: alerts that time raises, not a row."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from flowpulse import schemas
from flowpulse.operators.current import RUN_KEY
from flowpulse.operators.overdue import overdue_alerts
from flowpulse.operators.tasks import late_task_starts
from flowpulse.streaming.outbox import keep_rows, kept_rows, latest_landing, send_due
from flowpulse.streaming.storage import read_parquet_if_exists


def _some(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


RUN_CHANGES = _some(schemas.DAG_RUNS, *RUN_KEY, "run_type", "state", "change_id", "landed_at")
TASK_ENDS = _some(schemas.TASK_INSTANCES, *RUN_KEY, "task_id", "end_date", "change_id", "landed_at")
TASK_CHANGES = _some(schemas.TASK_INSTANCES, *RUN_KEY, "task_id", "task_order", "state", "start_date", "end_date", "change_id")
OVERDUE_ALERTS = StructType([StructField("alert_type", StringType()), *_some(schemas.DAG_RUNS, *RUN_KEY).fields,
                             StructField("raised_at", TimestampNTZType())])
LATE_STARTS = StructType([*_some(schemas.DAG_RUNS, *RUN_KEY).fields, StructField("previous_task_id", StringType()),
                          StructField("due_at", TimestampNTZType()), StructField("started_at", TimestampNTZType())])
LAST_ORDERS = StructType([StructField("dag_id", StringType()), StructField("last_order", IntegerType()),
                          StructField("batch_id", LongType())])


def _each_batch(changes: DataFrame, handle, checkpoint: str) -> StreamingQuery:
    def handled(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    return changes.writeStream.foreachBatch(handled).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def runs_affected(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """The runs that may be their DAG's newest at or after the first of the ``landed`` run changes.

    These are the runs that changed since, and the newest of those known before.
    """
    since = landed.groupBy("dag_id").agg(F.min("landed_at").alias("since"))
    known = runs.join(since, "dag_id")
    before = known.where("landed_at < since").groupBy("dag_id").agg(F.max("execution_date").alias("execution_date"))
    return known.where("landed_at >= since").select(*RUN_KEY).union(before)


def start_overdue_alerts(run_changes: DataFrame, task_changes: DataFrame, dag_config: DataFrame, outbox: str, state: str,
                         checkpoint: str) -> StreamingQuery:
    """Send each deadline and overrun alert to the outbox when it falls due (see ``operators.overdue``).

    Time is the latest landing seen in either log. A batch looks again at the runs whose tasks changed and,
    where runs of a DAG changed, at those that were its newest since.
    """
    spark = run_changes.sparkSession
    changes = run_changes.select(*RUN_CHANGES.fieldNames()).unionByName(
        task_changes.select(*TASK_ENDS.fieldNames()), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = batch.where("task_id IS NULL").select(*RUN_CHANGES.fieldNames())
        tasks = batch.where("task_id IS NOT NULL").select(*TASK_ENDS.fieldNames())
        keep_rows(landed, f"{state}/runs", batch_id)
        keep_rows(tasks, f"{state}/tasks", batch_id)
        runs = kept_rows(spark, f"{state}/runs", RUN_CHANGES).join(batch.select("dag_id").distinct(), "dag_id", "left_semi")
        affected = runs_affected(runs, landed).union(tasks.select(*RUN_KEY)).distinct()
        alerts = overdue_alerts(runs, kept_rows(spark, f"{state}/tasks", TASK_ENDS, affected), dag_config)
        send_due(alerts.join(affected, [*RUN_KEY], "left_semi"), affected,
                 latest_landing(spark, batch, f"{state}/clock", batch_id), outbox, state, batch_id)

    return _each_batch(changes, handle, checkpoint)


def start_late_task_starts(task_changes: DataFrame, outbox: str, state: str, checkpoint: str, max_gap_minutes: int = 5) -> StreamingQuery:
    """Send each task that didn't start in time after the one before it to the outbox (see ``tasks.late_task_starts``).

    A batch looks again at its own runs. When a DAG gets a task behind its last one, all its runs are looked
    at again, as a task may now be missing in each.
    """
    spark = task_changes.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep_rows(batch.select(*TASK_CHANGES.fieldNames()), f"{state}/tasks", batch_id)
        orders = read_parquet_if_exists(spark, f"{state}/orders", LAST_ORDERS).where(F.col("batch_id") < batch_id)
        before = orders.groupBy("dag_id").agg(F.max("last_order").alias("before"))
        last = (batch.groupBy("dag_id").agg(F.max("task_order").alias("last_order")).join(before, "dag_id", "left")
                .withColumns({"grown": F.col("last_order") > F.col("before"), "last_order": F.greatest("last_order", "before")}))
        last.write.mode("overwrite").parquet(f"{state}/orders/batch_id={batch_id}")
        last = spark.read.parquet(f"{state}/orders/batch_id={batch_id}")

        of_grown = kept_rows(spark, f"{state}/tasks", TASK_CHANGES).join(last.where("grown"), "dag_id", "left_semi")
        affected = batch.select(*RUN_KEY).union(of_grown.select(*RUN_KEY)).distinct()
        late = late_task_starts(kept_rows(spark, f"{state}/tasks", TASK_CHANGES, affected), last, max_gap_minutes)
        # A task due at this very moment may still start in time.
        send_due(late.withColumn("visible_from", F.timestamp_add("MICROSECOND", F.lit(1), F.col("due_at"))), affected,
                 latest_landing(spark, batch, f"{state}/clock", batch_id), outbox, state, batch_id)

    return _each_batch(task_changes, handle, checkpoint)
