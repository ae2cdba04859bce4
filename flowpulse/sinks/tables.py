"""Catalog tables the jobs write to.

Each table is created once (``CREATE TABLE IF NOT EXISTS``) with a declared
schema, optionally at an explicit location on shared storage, and written
with one INSERT per pass: rows never go through the driver.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.operators.history import HISTORY_COLUMNS
from flowpulse.streaming.storage import path_exists

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")
_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")

HISTORY_DDL = ("dag_id STRING, task_id STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, "
               "duration FLOAT, status STRING, date STRING")
# With what a later correction needs: the run's date, and whether the task had no end yet.
OPEN_HISTORY_DDL = HISTORY_DDL.replace("date STRING", "execution_date TIMESTAMP_NTZ, still_open BOOLEAN, corrected BOOLEAN, date STRING")
AVAILABILITY_DDL = "database_name STRING, table_name STRING, status STRING, timestamp TIMESTAMP_NTZ"
ALERTS_DDL = ("alert_type STRING, dag_id STRING, task_id STRING, execution_date TIMESTAMP_NTZ, "
              "as_of TIMESTAMP_NTZ, recipients ARRAY<STRING>, subject STRING, html_content STRING")


def _check_ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _location(location: str | None) -> str:
    if location is None:
        return ""
    return " LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fresh_table_name(base: str) -> str:
    return f"{base}_{uuid.uuid4().hex[:12]}"


def create_history_table(spark: SparkSession, table: str, location: str | None = None, ddl: str = HISTORY_DDL) -> None:
    """The task history: parquet, partitioned by the collector day ``date``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_ident(table)} ({ddl}) "
              f"USING parquet PARTITIONED BY (date){_location(location)}")
    if location is not None and path_exists(spark, location):  # days that an earlier session wrote there
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def append_history(rows: DataFrame, table: str) -> None:
    """Append rows to their ``date`` partitions; a rerun appends again."""
    rows.select(*HISTORY_COLUMNS).write.insertInto(_check_ident(table))


def replace_history_day(spark: SparkSession, rows: DataFrame, table: str, ds: str) -> None:
    """Replace partition ``date = ds`` with ``rows``; other partitions are untouched.

    A static-partition INSERT OVERWRITE: running it twice leaves the same
    table, and zero rows leave the partition empty.
    """
    if not _DAY.match(ds):
        raise ValueError(f"ds must be yyyy-MM-dd, not {ds!r}")
    view = fresh_table_name("history_day")
    rows.select(*HISTORY_COLUMNS[:-1]).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_check_ident(table)} PARTITION (date = '{ds}') "
                  f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_history_days(spark: SparkSession, rows: DataFrame, table: str, days) -> None:
    """Replace partitions ``days`` with ``rows`` in one dynamic-partition INSERT OVERWRITE.

    Partitions without rows in ``rows`` are emptied with a static overwrite.
    The overwrite mode is set for the statement only and restored after it.
    """
    days = list(days)
    for ds in days:
        if not _DAY.match(ds):
            raise ValueError(f"ds must be yyyy-MM-dd, not {ds!r}")
    view = fresh_table_name("history_days")
    rows = rows.where(F.col("date").isin(days)).select(*HISTORY_COLUMNS)
    rows.createOrReplaceTempView(view)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "dynamic")
        spark.sql(f"INSERT OVERWRITE TABLE {_check_ident(table)} PARTITION (date) SELECT * FROM {view}")
    finally:
        spark.conf.set(key, before)
        spark.catalog.dropTempView(view)
    present = {r[0] for r in rows.select("date").distinct().collect()}
    for ds in days:
        if ds not in present:
            replace_history_day(spark, rows.limit(0), table, ds)


def replace_present_days(rows: DataFrame, table: str) -> None:
    """Replace the ``date`` partitions that occur in ``rows``; all others, and their files, stay as they are.

    The rows are written to the checkpoint folder first, so they may come from the table itself.
    """
    spark, key = rows.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    rows, before = rows.select(*spark.table(_check_ident(table)).columns).checkpoint(), spark.conf.get(key)
    try:
        spark.conf.set(key, "dynamic")
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def create_availability_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_ident(table)} ({AVAILABILITY_DDL}) "
              f"USING parquet{_location(location)}")


def create_outbox_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_ident(table)} ({ALERTS_DDL}) "
              f"USING parquet{_location(location)}")


def append_rows(rows: DataFrame, table: str) -> None:
    """Append ``rows`` in the table's column order (an INSERT INTO)."""
    cols = rows.sparkSession.table(_check_ident(table)).columns
    rows.select(*cols).write.insertInto(table)
