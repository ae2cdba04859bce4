"""Small storage helpers for streaming sinks (Hadoop FileSystem through Spark)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same micro-batch (staging output)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def read_parquet_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
