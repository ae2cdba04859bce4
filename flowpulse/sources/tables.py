"""Batch and stream readers for the exported scheduler tables.

Each export is a Parquet table named after its content inside one folder.
Readers pass the declared schema, so column pruning and filter pushdown reach
the Parquet scan and no inference pass is made over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowpulse import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read export ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(folder, name))


def landed_pattern(folder: str, name: str) -> str:
    """Files of export ``name`` as they land: one file or several part files."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of every landed file of export ``name`` (what a stream has seen or will see)."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(landed_pattern(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read export ``name`` as a file stream.

    The pattern ``<name>*.parquet`` picks up the table whether it lands as a
    single file or as new part files next to it; each file is read once, as
    recorded in the stream checkpoint.
    """
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed_pattern(folder, name))
