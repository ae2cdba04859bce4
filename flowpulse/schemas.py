"""Declared schemas of the scheduler exports and of the tables the jobs write.

Schemas are always passed to readers, never inferred, so that a landed file
with a drifting type fails loudly instead of changing a result.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


TS = TimestampNTZType()

TASK_INSTANCES = _s(
    ("dag_id", StringType()), ("task_id", StringType()), ("run_id", StringType()),
    ("execution_date", TS), ("task_order", IntegerType()), ("try_number", IntegerType()),
    ("max_retries", IntegerType()), ("state", StringType()), ("queued_at", TS),
    ("start_date", TS), ("end_date", TS), ("duration", DoubleType()),
    ("hostname", StringType()), ("pool", StringType()), ("operator", StringType()),
    ("change_id", LongType()), ("landed_at", TS),
)

DAG_RUNS = _s(
    ("dag_id", StringType()), ("run_id", StringType()), ("run_type", StringType()),
    ("execution_date", TS), ("state", StringType()), ("external_trigger", BooleanType()),
    ("start_date", TS), ("end_date", TS), ("change_id", LongType()), ("landed_at", TS),
)

TASK_FAILURES = _s(
    ("fail_id", LongType()), ("dag_id", StringType()), ("task_id", StringType()),
    ("execution_date", TS), ("start_date", TS), ("end_date", TS), ("duration", IntegerType()),
)

DAG_CONFIG = _s(
    ("dag_id", StringType()), ("schedule_interval", StringType()), ("owner", StringType()),
    ("is_target", BooleanType()), ("max_minutes", IntegerType()),
    ("recipients", ArrayType(StringType())),
)

RUN_PAYLOADS = _s(
    ("fetch_id", LongType()), ("dag_id", StringType()), ("ds", StringType()),
    ("fetched_at", TS), ("status_code", IntegerType()), ("payload", StringType()),
)

TASK_PAYLOADS = _s(
    ("fetch_id", LongType()), ("dag_id", StringType()), ("run_id", StringType()),
    ("ds", StringType()), ("fetched_at", TS), ("status_code", IntegerType()),
    ("payload", StringType()),
)

CATALOG_LISTING = _s(
    ("database_name", StringType()), ("table_name", StringType()), ("checked_at", TS),
    ("is_temporary", BooleanType()),
)

CATALOG_METADATA = _s(
    ("database_name", StringType()), ("table_name", StringType()), ("checked_at", TS),
    ("table_type", StringType()), ("owner", StringType()), ("location", StringType()),
    ("created_at", TS), ("last_ddl_at", TS), ("num_columns", IntegerType()),
    ("partition_keys", ArrayType(StringType())),
)

JOB_RESULTS = _s(
    ("result_id", LongType()), ("dag_id", StringType()), ("task_id", StringType()),
    ("execution_date", TS), ("started_at", TS), ("finished_at", TS),
    ("exit_code", IntegerType()), ("command", StringType()), ("traceback", StringType()),
)

TASK_CONFIG = _s(("dag_id", StringType()), ("task_id", StringType()), ("retry_delay_seconds", IntegerType()))

POOL_SLOTS = _s(("grant_id", LongType()), ("pool", StringType()), ("worker_group", StringType()), ("slots", IntegerType()))

INPUTS = {
    "task_instances": TASK_INSTANCES,
    "dag_runs": DAG_RUNS,
    "task_failures": TASK_FAILURES,
    "dag_config": DAG_CONFIG,
    "run_payloads": RUN_PAYLOADS,
    "task_payloads": TASK_PAYLOADS,
    "catalog_listing": CATALOG_LISTING,
    "catalog_metadata": CATALOG_METADATA,
    "job_results": JOB_RESULTS,
    "task_config": TASK_CONFIG,
    "pool_slots": POOL_SLOTS,
}

ALERTS = _s(
    ("alert_type", StringType()), ("dag_id", StringType()), ("task_id", StringType()),
    ("execution_date", TS), ("as_of", TS), ("recipients", ArrayType(StringType())),
    ("subject", StringType()), ("html_content", StringType()),
)

TASK_HISTORY = _s(
    ("dag_id", StringType()), ("task_id", StringType()), ("start_date", TS), ("end_date", TS),
    ("duration", FloatType()), ("status", StringType()), ("date", StringType()),
)

TABLE_AVAILABILITY = _s(
    ("database_name", StringType()), ("table_name", StringType()), ("status", StringType()),
    ("timestamp", TS),
)
