"""An outbox of findings about runs that fall due as time passes, also when nothing more lands for their run.

Each micro-batch looks again at the runs that it can change. What it finds for a run replaces what earlier
batches found. Findings that are due go to the outbox; the others wait, and the first batch that reaches their
time sends them, whatever DAG its rows belong to. Every batch writes folders of its own, with overwrite, so a
replayed batch neither loses nor repeats a finding.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from flowpulse.operators.current import RUN_KEY
from flowpulse.streaming.storage import read_parquet_if_exists

DAY = "exec_day"
BATCH = StructField("batch_id", LongType())


def keep_rows(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch's rows to the log at ``path``, by day of their run."""
    (rows.distinct().withColumn(DAY, F.to_date("execution_date")).hint("rebalance", DAY)
     .write.mode("overwrite").partitionBy(DAY).parquet(f"{path}/batch_id={batch_id}"))


def kept_rows(spark: SparkSession, path: str, schema: StructType, runs: DataFrame | None = None) -> DataFrame:
    """The log at ``path``; with ``runs``, only their rows, read from the days that they belong to."""
    rows = read_parquet_if_exists(spark, path, StructType([*schema.fields, BATCH, StructField(DAY, DateType())]))
    if runs is not None:
        rows = rows.join(runs.select(*RUN_KEY, F.to_date("execution_date").alias(DAY)), [*RUN_KEY, DAY], "left_semi")
    return rows.select(*schema.fieldNames())


def latest_landing(spark: SparkSession, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """One row with the latest ``landed_at`` of this batch and the ones before it, as ``now``."""
    clock = StructType([StructField("now", TimestampNTZType()), BATCH])
    before = read_parquet_if_exists(spark, path, clock).where(F.col("batch_id") < batch_id).select("now")
    now = batch.select(F.col("landed_at").alias("now")).union(before).agg(F.max("now").alias("now"))
    now.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return spark.read.schema(StructType(clock.fields[:1])).parquet(f"{path}/batch_id={batch_id}")


def send_due(found: DataFrame, looked_at: DataFrame, now: DataFrame, outbox: str, state: str, batch_id: int) -> None:
    """Send what is due by ``now``: of ``found``, and of what earlier batches found for runs not in ``looked_at``.

    ``found`` has the columns of a run's key and ``visible_from``, from when on it is due.
    """
    spark = found.sparkSession
    looked_at.select(*RUN_KEY).distinct().write.mode("overwrite").parquet(f"{state}/looked_at/batch_id={batch_id}")
    replaced = spark.read.parquet(f"{state}/looked_at/batch_id={batch_id}")
    found = found.withColumn("found_in", F.lit(batch_id).cast("long"))
    waiting = read_parquet_if_exists(spark, f"{state}/waiting/batch_id={batch_id - 1}", found.schema)
    known = found.unionByName(waiting.join(replaced, [*RUN_KEY], "left_anti")).join(F.broadcast(now)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        is_due = F.col("visible_from") <= F.col("now")
        known.where(is_due).drop("now").write.mode("overwrite").parquet(f"{outbox}/batch_id={batch_id}")
        known.where(~is_due).drop("now").write.mode("overwrite").parquet(f"{state}/waiting/batch_id={batch_id}")
    finally:
        known.unpersist()


def read_sent(spark: SparkSession, outbox: str, state: str, schema: StructType) -> DataFrame:
    """What was sent about each run since it was last looked at."""
    keys = StructType([f for f in schema.fields if f.name in RUN_KEY] + [BATCH])
    last = (read_parquet_if_exists(spark, f"{state}/looked_at", keys).groupBy(*RUN_KEY).agg(F.max("batch_id").alias("found_in")))
    sent = read_parquet_if_exists(spark, outbox, StructType([*schema.fields, StructField("found_in", LongType())]))
    return sent.join(last, [*RUN_KEY, "found_in"], "left_semi").select(*schema.fieldNames())
