"""Current-state tables kept up to date from a change-log stream.

Each micro-batch is merged into a parquet table partitioned by a coarse
column (the execution day for runs and task instances): only partitions the
batch touches are read, merged with "greatest ``change_id`` per key wins",
staged, and swapped in with dynamic partition overwrite. Because the merge
is a maximum, applying a batch twice, in another order, or split
differently gives the same table, and an older change landing late never
replaces a newer one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from flowpulse.operators.current import latest_per_key
from flowpulse.streaming.storage import delete_own_path, path_exists, read_parquet_if_exists


def merge_latest(spark: SparkSession, batch: DataFrame, table_path: str, key, partition_col: str,
                 partition_expr, batch_id: int, order_col: str = "change_id") -> None:
    """Merge ``batch`` into the table at ``table_path`` keeping the latest row per key.

    The merged content of the touched partitions is first written to a
    staging folder of this micro-batch, then swapped in. If the swap is
    interrupted (executor or driver loss), the replayed batch finds the
    complete staging output (``_SUCCESS``) and swaps it in again, so a
    partially replaced table is never merged with.
    """
    batch = batch.withColumn(partition_col, partition_expr)
    schema = StructType(list(batch.schema.fields))
    staging = f"{table_path}/_staging/batch={batch_id}"
    merged = None
    if path_exists(spark, f"{staging}/_SUCCESS"):
        merged = spark.read.schema(schema).parquet(staging)
    else:
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        if not touched:
            return
        if path_exists(spark, table_path):
            old = (spark.read.schema(schema).parquet(table_path)
                   .where(F.col(partition_col).isin(touched)))
            latest_per_key(old.unionByName(batch), key, order_col).write.mode("overwrite").parquet(staging)
            merged = spark.read.schema(schema).parquet(staging)
        else:
            # No earlier rows can be lost: an interrupted first write is
            # repaired by merging the replayed batch with what was written.
            merged, staging = latest_per_key(batch, key, order_col), None
    # REBALANCE groups each partition's rows into few files and lets adaptive
    # execution split a partition that is too large for one task.
    (merged.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table_path))
    if staging:
        delete_own_path(spark, staging)


def start_current_table(changes: DataFrame, table_path: str, checkpoint: str, key,
                        partition_col: str = "exec_day", available_now: bool = True) -> StreamingQuery:
    """Start a stream that upserts change rows into a current-state table."""
    spark = changes.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge_latest(spark, batch, table_path, key, partition_col, F.to_date("execution_date"), batch_id)
        finally:
            batch.unpersist()

    writer = changes.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_table(spark: SparkSession, table_path: str, schema: StructType,
                       partition_col: str = "exec_day") -> DataFrame:
    """The current-state table with the input columns (the partition column dropped)."""
    full = StructType(list(schema.fields) + [StructField(partition_col, DateType())])
    return read_parquet_if_exists(spark, table_path, full).select(*schema.fieldNames())


# SQL statements of the current-state tables (DuckDB), used as checks.
TASK_INSTANCES_CURRENT_SQL = """
SELECT dag_id, task_id, run_id, execution_date, task_order, try_number, max_retries, state, queued_at,
       start_date, end_date, duration, hostname, pool, operator, change_id, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id ORDER BY change_id DESC) AS rn
      FROM task_instances) WHERE rn = 1
"""

DAG_RUNS_CURRENT_SQL = """
SELECT dag_id, run_id, run_type, execution_date, state, external_trigger, start_date, end_date, change_id,
       landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date ORDER BY change_id DESC) AS rn
      FROM dag_runs) WHERE rn = 1
"""
