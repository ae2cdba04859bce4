"""Streams over the task change log: clean changes, windowed counts, running tasks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from flowpulse import schemas
from flowpulse.functions.columns import event_time, floor_to_minutes, norm_state
from flowpulse.operators.current import TASK_KEY, latest_per_key
from flowpulse.streaming.storage import path_exists, read_parquet_if_exists
from flowpulse.streaming.upsert import merge_latest


def start_dedup_stream(changes: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Append each change once to a parquet table, however far apart its copies land.

    Streaming ``dropDuplicates`` keeps the change ids seen in the state store
    (use the RocksDB provider at scale); the file sink commits each batch
    once, so a restart adds no duplicates and loses no rows. No watermark:
    a late change is never dropped.
    """
    return (changes.dropDuplicates(["change_id"]).writeStream.format("parquet")
            .option("path", output_path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


COUNTED_CHANGES = StructType([
    StructField("change_id", LongType()), StructField("window_start", schemas.TS), StructField("state", StringType()),
    StructField("day", DateType()), StructField("batch_id", LongType()),
])


def start_windowed_state_counts(changes: DataFrame, output_path: str, checkpoint: str,
                                window_minutes: int = 15, allowed_lateness_minutes: int = 60) -> StreamingQuery:
    """Keep the distinct changes that count in their event-time window.

    A change counts only if it landed within ``allowed_lateness_minutes``
    after its window closed. That rule looks at the row alone, so neither the
    order of files nor the cut of micro-batches changes the result. Each
    micro-batch compares itself with the kept changes of its event days and
    writes the new ones to a folder of its own, so a replay writes the same.
    """
    spark = changes.sparkSession
    window = floor_to_minutes("event_time", window_minutes)
    closes = F.timestamp_add("MINUTE", F.lit(window_minutes + allowed_lateness_minutes), window)

    def keep(batch: DataFrame, batch_id: int) -> None:
        counted = (batch.withColumn("event_time", event_time())
                   .where(F.col("event_time").isNotNull() & (F.col("landed_at") <= closes))
                   .select("change_id", window.cast("timestamp_ntz").alias("window_start"),
                           F.coalesce(norm_state(), F.lit("unknown")).alias("state"), F.to_date("event_time").alias("day"))
                   .dropDuplicates(["change_id"]))
        days = [r[0] for r in counted.select("day").distinct().collect()]
        before = (read_parquet_if_exists(spark, output_path, COUNTED_CHANGES)
                  .where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)))
        (counted.join(before.select("change_id", "day"), ["change_id", "day"], "left_anti")
         .select("change_id", "window_start", "state", "day")
         .write.mode("overwrite").partitionBy("day").parquet(f"{output_path}/batch_id={batch_id}"))

    return (changes.writeStream.foreachBatch(keep)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_window_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Changes per window and state among those that ``start_windowed_state_counts`` has kept."""
    return (read_parquet_if_exists(spark, output_path, COUNTED_CHANGES)
            .groupBy("window_start", "state").agg(F.count(F.lit(1)).alias("changes")))


def read_latest_counts(spark: SparkSession, output_path: str, schema: StructType, key) -> DataFrame:
    """Per key, the row written by the latest micro-batch."""
    rows = read_parquet_if_exists(spark, output_path, schema).select(*schema.fieldNames())
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


RUNNING_STATE = StructType([
    StructField("dag_id", StringType()), StructField("execution_date", schemas.TS),
    StructField("task_id", StringType()), StructField("change_id", LongType()),
    StructField("running", BooleanType()), StructField("exec_day", DateType()),
])

RUNNING_COUNTS = StructType([
    StructField("dag_id", StringType()), StructField("running", LongType()),
    StructField("batch_id", LongType()),
])

RUNNING_DELTAS = StructType([StructField("dag_id", StringType()), StructField("delta", LongType())])


def start_running_counts(changes: DataFrame, state_path: str, output_path: str,
                         checkpoint: str) -> StreamingQuery:
    """Per-DAG count of task instances whose latest change says 'running'.

    Each micro-batch looks up the current (change_id, running) of the task
    instances it touches in a narrow state table partitioned by execution
    day (only those days are read), and computes per DAG how many instances
    started or stopped running. That delta is written once per batch id
    before the state is merged, so a replayed batch reuses it instead of
    counting again; counts are the previous counts plus the delta, written
    per batch. Late or repeated rows cannot lower a newer change.
    """
    spark = changes.sparkSession
    day = F.to_date("execution_date")
    deltas_path, counts_path = f"{output_path}/deltas", f"{output_path}/counts"

    def update(batch: DataFrame, batch_id: int) -> None:
        narrow = (batch.select(*TASK_KEY, "change_id",
                               F.coalesce(norm_state() == "running", F.lit(False)).alias("running"))
                  .withColumn("exec_day", day).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            _count(narrow, batch_id)
        finally:
            narrow.unpersist()

    def _count(narrow: DataFrame, batch_id: int) -> None:
        delta_at = f"{deltas_path}/batch={batch_id}"
        if not path_exists(spark, f"{delta_at}/_SUCCESS"):
            days = [r[0] for r in narrow.select("exec_day").distinct().collect()]
            if not days:
                return
            before = (read_parquet_if_exists(spark, state_path, RUNNING_STATE)
                      .where(F.col("exec_day").isin(days))
                      .join(narrow.select(*TASK_KEY, "exec_day").distinct(), [*TASK_KEY, "exec_day"],
                            "left_semi"))
            after = latest_per_key(before.unionByName(narrow), TASK_KEY)
            flags = (after.select("dag_id", F.col("running").cast("long").alias("d"))
                     .unionByName(before.select("dag_id", (-F.col("running").cast("long")).alias("d"))))
            flags.groupBy("dag_id").agg(F.sum("d").alias("delta")).write.mode("overwrite").parquet(delta_at)
        merge_latest(spark, narrow.drop("exec_day"), state_path, TASK_KEY, "exec_day", day, batch_id)
        delta = spark.read.schema(RUNNING_DELTAS).parquet(delta_at)
        prior = read_parquet_if_exists(spark, counts_path, RUNNING_COUNTS).where(F.col("batch_id") < batch_id)
        w = Window.partitionBy("dag_id").orderBy(F.col("batch_id").desc())
        prior = (prior.join(delta.select("dag_id"), "dag_id", "left_semi")
                 .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("dag_id", "running"))
        (delta.join(prior, "dag_id", "left")
         .select("dag_id", (F.coalesce("running", F.lit(0)) + F.col("delta")).alias("running"),
                 F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}"))

    return (changes.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# SQL statements of the stream results (DuckDB), used as checks.
TASK_CHANGES_DEDUP_SQL = "SELECT DISTINCT * FROM task_instances"

STATE_CHANGES_WINDOWED_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) *, coalesce(end_date, start_date, queued_at) AS ev FROM task_instances)
, w AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, ev) AS window_start FROM d WHERE ev IS NOT NULL)
SELECT window_start, coalesce(lower(trim(state)), 'unknown') AS state, count(*) AS changes FROM w
WHERE landed_at <= window_start + INTERVAL 75 MINUTE GROUP BY 1, 2
"""

RUNNING_TASKS_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id
             ORDER BY change_id DESC) AS rn FROM task_instances) WHERE rn = 1)
SELECT dag_id, count(*) FILTER (WHERE lower(trim(state)) = 'running') AS running FROM cur GROUP BY 1
"""
