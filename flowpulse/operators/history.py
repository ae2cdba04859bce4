"""The daily task-history snapshot built from raw API payloads.

For each DAG and collector day ``ds``: the latest status-200 run-list fetch,
its first listed run, that run's latest status-200 task-list fetch for the
same day, one history row per task object. All days are computed in one
plan keyed by (dag_id, ds); there is no loop over days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.columns import DEFAULT_AS_OF, end_or_now, norm_state, whole_minutes
from flowpulse.operators.current import TASK_KEY, current_tasks
from flowpulse.sources.payloads import TASK_OBJECTS_SQL, first_run_listed, iso_utc_sql, tasks_from_payloads

HISTORY_COLUMNS = ["dag_id", "task_id", "start_date", "end_date", "duration", "status", "date"]


def history_details(run_payloads: DataFrame, task_payloads: DataFrame, as_of=DEFAULT_AS_OF,
                    ds: str | None = None) -> DataFrame:
    """History rows with the run's ``execution_date`` and ``still_open``: the task had no end, so ``as_of`` stands for it.

    Only the id of the first listed run leaves a run list, and only fetches of chosen runs are compared.
    """
    if ds is not None:
        run_payloads = run_payloads.where(F.col("ds") == ds)
        task_payloads = task_payloads.where(F.col("ds") == ds)
    newest = F.struct("fetched_at", "fetch_id")
    listed = run_payloads.where("status_code = 200").select("dag_id", "ds", newest.alias("fetch"), first_run_listed(
        F.col("payload"), F.col("status_code")).alias("run_id"))
    chosen = listed.groupBy("dag_id", "ds").agg(F.max_by("run_id", "fetch").alias("run_id")).where("run_id is not null")
    keys = ["dag_id", "run_id", "ds"]
    last = Window.partitionBy(*keys).orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    fetches = (task_payloads.where("status_code = 200").join(chosen, keys, "left_semi")
               .withColumn("nth", F.row_number().over(last)).where("nth = 1"))
    tasks = tasks_from_payloads(fetches, "ds").withColumn("end_date", end_or_now("end_text", "end_date", as_of))
    return tasks.select(
        "dag_id", "task_id", "start_date", "end_date",
        whole_minutes("start_date", "end_date").cast("float").alias("duration"),
        F.col("state").alias("status"), F.col("ds").alias("date"), "execution_date",
        (F.trim(F.coalesce("end_text", F.lit(""))) == "").alias("still_open"))


def history_rows(run_payloads: DataFrame, task_payloads: DataFrame, as_of=DEFAULT_AS_OF,
                 ds: str | None = None) -> DataFrame:
    """History rows for collector day ``ds``, or for every day present when None."""
    return history_details(run_payloads, task_payloads, as_of, ds).select(*HISTORY_COLUMNS)


def final_outcomes(rows: DataFrame, task_instances: DataFrame) -> DataFrame:
    """Start, end and state (``final_...``) of the tasks that ``rows`` show as open and that have succeeded or failed since."""
    still_open = rows.where("still_open").select(*TASK_KEY).distinct()
    state = norm_state()
    return (current_tasks(task_instances.join(still_open, [*TASK_KEY], "left_semi"))
            .where(state.isin("success", "failed") & F.col("end_date").isNotNull())
            .select(*TASK_KEY, F.col("start_date").alias("final_start"), F.col("end_date").alias("final_end"), state.alias("final_state")))


def corrected_history(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``rows`` with their final times and state where they were open and ``outcomes`` knows the end."""
    known = F.col("still_open") & F.col("final_end").isNotNull()
    new = {"start_date": F.col("final_start"), "end_date": F.col("final_end"), "status": F.col("final_state"),
           "duration": whole_minutes("final_start", "final_end").cast("float"), "still_open": F.lit(False), "corrected": F.lit(True)}
    joined = rows.join(outcomes, [*TASK_KEY], "left")
    return joined.select(*(F.when(known, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in rows.columns))


def history_count(history: DataFrame) -> DataFrame:
    """Number of rows of a task history, repeated rows counted each time."""
    return history.agg(F.count(F.lit(1)).alias("row_count"))


def history_row_count(run_payloads: DataFrame, task_payloads: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows the history holds after a snapshot of every collector day."""
    return history_count(history_rows(run_payloads, task_payloads, as_of))


# SQL statement of the history rows of every collector day (DuckDB), used as a check.
HISTORY_ROWS_SQL = f"""
WITH rf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, ds
              ORDER BY fetched_at DESC, fetch_id DESC) AS r FROM run_payloads WHERE status_code = 200) WHERE r = 1)
, chosen AS (SELECT dag_id, ds, json_extract_string(payload, '$.dag_runs[0].dag_run_id') AS run_id FROM rf
             WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
               AND json_type(payload, '$.dag_runs') = 'ARRAY' AND json_array_length(payload, '$.dag_runs') > 0)
, tf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, ds
              ORDER BY fetched_at DESC, fetch_id DESC) AS r FROM task_payloads WHERE status_code = 200) WHERE r = 1)
, sel AS (SELECT tf.* FROM tf JOIN chosen c ON c.dag_id = tf.dag_id AND c.run_id = tf.run_id AND c.ds = tf.ds)
, o AS ({TASK_OBJECTS_SQL.format(source="sel")})
, p AS (SELECT ds, t->>'dag_id' AS dag_id, t->>'task_id' AS task_id, t->>'state' AS status,
          {iso_utc_sql("t->>'start_date'")} AS start_date,
          CASE WHEN t->>'end_date' IS NULL OR trim(t->>'end_date') = '' THEN TIMESTAMP '2026-04-12 12:00:00'
               ELSE {iso_utc_sql("t->>'end_date'")} END AS end_date
        FROM o WHERE json_type(t) = 'OBJECT')
SELECT dag_id, task_id, start_date, end_date, CAST(date_sub('minute', start_date, end_date) AS FLOAT) AS duration,
       status, ds AS date FROM p
"""

HISTORY_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM (" + HISTORY_ROWS_SQL + ")"

TASK_HISTORY_SNAPSHOT_SQL = "SELECT * FROM (" + HISTORY_ROWS_SQL + ") WHERE date = '2026-04-11'"

# A rerun leaves partition ds holding exactly the snapshot rows of ds.
TASK_HISTORY_RERUN_SQL = TASK_HISTORY_SNAPSHOT_SQL

TASK_HISTORY_CORRECTED_SQL = f"""
WITH h AS (SELECT * FROM ({HISTORY_ROWS_SQL.replace("SELECT dag_id, task_id,", "SELECT execution_date, still_open, dag_id, task_id,").replace(
    "AS start_date,", "AS start_date, " + iso_utc_sql("t->>'execution_date'") + " AS execution_date, coalesce(trim(t->>'end_date'), '') = '' AS still_open,", 1)}))
, c AS (SELECT *, lower(trim(state)) AS s FROM (SELECT *, row_number() OVER (
          PARTITION BY dag_id, execution_date, task_id ORDER BY change_id DESC) AS rn FROM task_instances) WHERE rn = 1)
, j AS (SELECT h.*, c.start_date AS final_start, c.end_date AS final_end, c.s, h.still_open AND c.dag_id IS NOT NULL AS corrected
        FROM h LEFT JOIN c ON c.dag_id = h.dag_id AND c.task_id = h.task_id AND c.execution_date = h.execution_date
                           AND c.s IN ('success', 'failed') AND c.end_date IS NOT NULL)
SELECT dag_id, task_id, CASE WHEN corrected THEN final_start ELSE start_date END AS start_date,
       CASE WHEN corrected THEN final_end ELSE end_date END AS end_date,
       CAST(CASE WHEN corrected THEN date_sub('minute', final_start, final_end) ELSE duration END AS FLOAT) AS duration,
       CASE WHEN corrected THEN s ELSE status END AS status, date, corrected
FROM j
"""
