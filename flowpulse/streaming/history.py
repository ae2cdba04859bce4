"""Task history kept current as task-list payloads land.

Raw payload rows of each micro-batch are kept in a state folder partitioned
by collector day (one sub-folder per batch, overwritten on replay). For
every day a batch touches, the day's history is recomputed with the same
batch operator as the daily snapshot and replaces that day's partition, so
the stream's result equals the snapshot for every day by construction.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowpulse import schemas
from flowpulse.functions.columns import DEFAULT_AS_OF
from flowpulse.operators.history import HISTORY_ROWS_SQL, history_rows
from flowpulse.sinks.tables import create_history_table, replace_history_days


def start_history_stream(spark: SparkSession, run_payloads: DataFrame, task_payload_stream: DataFrame,
                         table: str, table_location: str, state_path: str, checkpoint: str,
                         as_of=DEFAULT_AS_OF) -> StreamingQuery:
    """Start the stream; it processes all available payloads, then stops."""
    create_history_table(spark, table, table_location)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _land_and_rebuild(batch, batch_id)
        finally:
            batch.unpersist()

    def _land_and_rebuild(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("ds").distinct().collect()]
        if not days:
            return
        (batch.hint("rebalance", "ds").write.mode("overwrite").partitionBy("ds")
         .parquet(f"{state_path}/batch={batch_id}"))
        landed = (spark.read.schema(schemas.TASK_PAYLOADS).option("basePath", state_path)
                  .parquet(state_path).where(F.col("ds").isin(days))
                  .dropDuplicates(["fetch_id"]))
        rows = history_rows(run_payloads.where(F.col("ds").isin(days)), landed, as_of)
        replace_history_days(spark, rows.persist(StorageLevel.MEMORY_AND_DISK), table, days)
        rows.unpersist()

    return (task_payload_stream.writeStream.foreachBatch(update)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# The stream's final history equals the snapshot of every collector day.
TASK_HISTORY_STREAM_SQL = HISTORY_ROWS_SQL
