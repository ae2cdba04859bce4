"""Alert rows: one DataFrame per rule, all sharing the outbox schema.

An alert is a row (alert_type, dag_id, task_id, execution_date, as_of,
recipients, subject, html_content). Rules never read the clock: ``as_of`` is
the explicit time of the pass, so passes are reproducible and tell apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpulse.functions.columns import (
    DEFAULT_AS_OF, DEFAULT_BASE_URL, DEFAULT_RECIPIENTS, DEFAULT_ZONE, US_PER_MINUTE, log_url,
    micros_between, norm_state, recipients_lit, ts_lit, utc_to_local, whole_minutes,
)
from flowpulse.operators.current import TASK_KEY, current_tasks
from flowpulse.operators.failures import task_failure_lookup
from flowpulse.operators.runs import latest_execution_date, monitor_gate, target_dags
from flowpulse.operators.tasks import (
    STATUS_CHECK_TASK, adjacent_task_pairs, run_tasks, unfinished_tasks,
)

ALERT_COLUMNS = ["alert_type", "dag_id", "task_id", "execution_date", "as_of", "recipients",
                 "subject", "html_content"]
ALERT_IDENTITY = ["alert_type", "dag_id", "execution_date", "task_id"]
JOB_FAILED_SUBJECT = "A Spark job launched from a workflow task failed"


def alert_text(*parts) -> Column:
    """Concatenate literals and columns; null columns print as an empty string."""
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return F.concat(*cols)


def _when(c) -> Column:
    """A timestamp as yyyy-MM-dd HH:mm:ss text for alert bodies."""
    return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")


def _alert(df: DataFrame, alert_type: str, task_id: Column, as_of, recipients, subject: Column,
           body: Column, subject_prefix: str = "") -> DataFrame:
    return df.select(
        F.lit(alert_type).alias("alert_type"), F.col("dag_id"), task_id.cast("string").alias("task_id"),
        F.col("execution_date").cast("timestamp_ntz").alias("execution_date"),
        ts_lit(as_of).alias("as_of"), recipients_lit(recipients).alias("recipients"),
        F.concat(F.lit(subject_prefix), subject).alias("subject"), body.alias("html_content"))


def past_local_time(as_of, hour: int = 10, zone: str = DEFAULT_ZONE) -> Column:
    """True when ``as_of`` in ``zone`` wall-clock time is strictly after ``hour``:00 of its day.

    A constant expression: Catalyst folds it before the plan runs.
    """
    local = utc_to_local(ts_lit(as_of), zone)
    cutoff = F.timestamp_add("HOUR", F.lit(hour), F.date_trunc("day", local).cast("timestamp_ntz"))
    return local > cutoff


def deadline_alerts(dag_runs: DataFrame, task_instances: DataFrame, as_of=DEFAULT_AS_OF,
                    recipients=DEFAULT_RECIPIENTS, deadline_hour: int = 10, zone: str = DEFAULT_ZONE,
                    exclude=(STATUS_CHECK_TASK,), subject_prefix: str = "") -> DataFrame:
    """One alert per DAG whose newest run still has unfinished tasks after the deadline."""
    newest = latest_execution_date(dag_runs).select(
        "dag_id", F.col("latest_execution_date").alias("execution_date"))
    open_runs = (unfinished_tasks(current_tasks(run_tasks(task_instances, newest)), exclude)
                 .groupBy("dag_id", "execution_date").agg(F.count(F.lit(1)).alias("open_tasks"))
                 .where(past_local_time(as_of, deadline_hour, zone)))
    d = F.col("dag_id")
    return _alert(
        open_runs, "deadline", F.lit(None), as_of, recipients,
        alert_text(d, f": {deadline_hour:02d}:00 deadline missed"),
        alert_text("Run ", _when("execution_date"), " was due by ", f"{deadline_hour:02d}:00 ({zone}). Tasks without an end: ",
                   F.col("open_tasks"), "."),
        subject_prefix)


def gap_exceeded(max_gap_minutes: int) -> Column:
    """Both times known and the later start strictly more than the limit after the earlier end."""
    return micros_between("end_date", "next_start_date") > max_gap_minutes * US_PER_MINUTE


def retries_exhausted(rule: str = "attempts") -> Column:
    """Whether a failed instance used up its retries.

    ``attempts``: more failure records than ``max_retries``. ``duration``:
    the last record's duration is at least ``max_retries`` (the literal rule).
    """
    if rule == "attempts":
        return F.col("n_failures") > F.col("max_retries")
    if rule == "duration":
        return F.col("last_duration").isNotNull() & (F.col("last_duration") >= F.col("max_retries"))
    raise ValueError(f"rule must be 'attempts' or 'duration', not {rule!r}")


def alerts_union(*frames: DataFrame) -> DataFrame:
    """Concatenate alert sets by column name, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def gap_alerts_of_pairs(pairs: DataFrame, as_of=DEFAULT_AS_OF, max_gap_minutes: int = 5,
                        recipients=DEFAULT_RECIPIENTS, subject_prefix: str = "") -> DataFrame:
    """Gap alerts for adjacent task pairs (see ``tasks.adjacent_task_pairs``)."""
    late = pairs.where(gap_exceeded(max_gap_minutes))
    nxt, prev = F.col("next_task_id"), F.col("task_id")
    return _alert(
        late, "task_gap", nxt, as_of, recipients,
        alert_text(F.col("dag_id"), ": idle before ", nxt),
        alert_text("Idle minutes between ", prev, " (ended ", _when("end_date"), ") and ", nxt, " (began ",
                   _when("next_start_date"), "): ", whole_minutes("end_date", "next_start_date"),
                   f", limit {max_gap_minutes}."),
        subject_prefix)


def task_gap_alerts(task_instances: DataFrame, as_of=DEFAULT_AS_OF, max_gap_minutes: int = 5,
                    recipients=DEFAULT_RECIPIENTS, subject_prefix: str = "") -> DataFrame:
    """One alert per adjacent pair whose later task started over the limit after the earlier ended."""
    return gap_alerts_of_pairs(adjacent_task_pairs(task_instances), as_of, max_gap_minutes, recipients,
                               subject_prefix)


def run_overrun_alerts(dag_runs: DataFrame, dag_config: DataFrame, as_of=DEFAULT_AS_OF,
                       recipients=DEFAULT_RECIPIENTS, subject_prefix: str = "") -> DataFrame:
    """One alert per gated DAG whose time since its newest execution date exceeds its budget."""
    return overrun_alerts_of_gate(monitor_gate(dag_runs, dag_config), as_of, recipients, subject_prefix)


def overrun_alerts_of_gate(gate: DataFrame, as_of=DEFAULT_AS_OF, recipients=DEFAULT_RECIPIENTS,
                           subject_prefix: str = "") -> DataFrame:
    """Overrun alerts for rows of the monitor gate (see ``runs.monitor_gate``)."""
    elapsed = micros_between("latest_execution_date", ts_lit(as_of))
    budget = F.col("max_minutes")
    over = gate.where(budget.isNotNull() & (budget != 0)
                      & (elapsed > budget.cast("long") * US_PER_MINUTE))
    d = F.col("dag_id")
    return _alert(
        over.withColumnRenamed("latest_execution_date", "execution_date"), "run_overrun", F.lit(None),
        as_of, recipients,
        alert_text(d, ": over budget"),
        alert_text("Run ", _when("execution_date"), " is open for ", whole_minutes("execution_date", ts_lit(as_of)),
                   " minutes, budget ", budget, "."),
        subject_prefix)


def failed_task_alerts(task_instances: DataFrame, task_failures: DataFrame, dag_config: DataFrame,
                       as_of=DEFAULT_AS_OF, base_url: str = DEFAULT_BASE_URL,
                       recipients=DEFAULT_RECIPIENTS, rule: str = "attempts",
                       subject_prefix: str = "") -> DataFrame:
    """One alert per failed task instance of a monitored DAG that used up its retries.

    ``rule="attempts"``: more failure records than ``max_retries``.
    ``rule="duration"``: the last record's duration is at least ``max_retries``.
    A failed instance with no failure record never alerts.
    """
    # Only instances with a failure record can alert, so the others aren't brought to their current state.
    recorded = target_dags(task_instances, dag_config).join(task_failures.select(*TASK_KEY).distinct(), [*TASK_KEY], "left_semi")
    current = current_tasks(recorded)
    return failed_alerts_of_current(current, task_failures, as_of, base_url, recipients, rule, subject_prefix)


def failed_alerts_of_current(current: DataFrame, task_failures: DataFrame, as_of=DEFAULT_AS_OF,
                             base_url: str = DEFAULT_BASE_URL, recipients=DEFAULT_RECIPIENTS,
                             rule: str = "attempts", subject_prefix: str = "") -> DataFrame:
    """Failed-task alerts for already-current task rows of monitored DAGs."""
    exhausted = retries_exhausted(rule)
    failed = current.where(norm_state() == "failed")
    joined = task_failure_lookup(failed, task_failures)
    t, d = F.col("task_id"), F.col("dag_id")
    return _alert(
        joined.where(exhausted), "task_failed", t, as_of, recipients,
        alert_text(d, ": no retries left for ", t),
        alert_text("Failed tries in run ", _when("execution_date"), ": ", F.col("n_failures"), ", retries allowed: ",
                   F.col("max_retries"), ". Log: ", log_url(base_url)),
        subject_prefix)


def job_failure_alerts(job_results: DataFrame, as_of=DEFAULT_AS_OF,
                       recipients=DEFAULT_RECIPIENTS, subject_prefix: str = "") -> DataFrame:
    """One alert per failed shell-launched Spark job try, carrying its traceback."""
    failed = job_results.where(F.col("traceback").isNotNull())
    return _alert(failed, "job_failed", F.col("task_id"), as_of, recipients, F.lit(JOB_FAILED_SUBJECT),
                  F.concat(F.lit("<pre>"), F.col("traceback"), F.lit("</pre>")), subject_prefix)


def monitor_alerts(dag_runs: DataFrame, task_instances: DataFrame, task_failures: DataFrame,
                   dag_config: DataFrame, as_of=DEFAULT_AS_OF, base_url: str = DEFAULT_BASE_URL,
                   max_gap_minutes: int = 5, recipients=DEFAULT_RECIPIENTS, rule: str = "attempts",
                   subject_prefix: str = "") -> DataFrame:
    """The monitor pass over all target DAGs.

    Gap alerts for each gated DAG's newest run, run overruns and exhausted
    retries, duplicates kept. The gate is applied before the pairing window,
    so only the gated runs' task rows are windowed.
    """
    gate = monitor_gate(dag_runs, dag_config)
    newest_runs = gate.select("dag_id", F.col("latest_execution_date").alias("execution_date"))
    gated_tasks = run_tasks(task_instances, newest_runs)
    gaps = gap_alerts_of_pairs(adjacent_task_pairs(gated_tasks), as_of, max_gap_minutes, recipients,
                       subject_prefix)
    overruns = overrun_alerts_of_gate(gate, as_of, recipients, subject_prefix)
    failures = failed_task_alerts(task_instances, task_failures, dag_config, as_of, base_url,
                                  recipients, rule, subject_prefix)
    return alerts_union(gaps, overruns, failures)


def alert_outbox(dag_runs: DataFrame, task_instances: DataFrame, task_failures: DataFrame,
                 dag_config: DataFrame, job_results: DataFrame, as_of=DEFAULT_AS_OF,
                 base_url: str = DEFAULT_BASE_URL, max_gap_minutes: int = 5,
                 recipients=DEFAULT_RECIPIENTS, subject_prefix: str = "") -> DataFrame:
    """All alerts of one pass: deadline, monitor and job failures, duplicates kept."""
    return alerts_union(
        deadline_alerts(dag_runs, task_instances, as_of, recipients, subject_prefix=subject_prefix),
        monitor_alerts(dag_runs, task_instances, task_failures, dag_config, as_of, base_url,
                       max_gap_minutes, recipients, subject_prefix=subject_prefix),
        job_failure_alerts(job_results, as_of, recipients, subject_prefix))


def alert_counts_by_dag(dag_runs: DataFrame, task_instances: DataFrame, task_failures: DataFrame,
                        dag_config: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    alerts = deadline_alerts(dag_runs, task_instances, as_of).unionByName(
        monitor_alerts(dag_runs, task_instances, task_failures, dag_config, as_of))
    return alerts.groupBy("dag_id", "alert_type").agg(F.count(F.lit(1)).alias("alerts"))


def _landed_by(df: DataFrame, t) -> DataFrame:
    return df.where(F.col("landed_at") <= ts_lit(t))


def new_alerts_since_previous_pass(dag_runs: DataFrame, task_instances: DataFrame,
                                   task_failures: DataFrame, dag_config: DataFrame,
                                   as_of=DEFAULT_AS_OF, pass_minutes: int = 5) -> DataFrame:
    """Monitor alerts raised at ``as_of`` and not by the pass ``pass_minutes`` earlier.

    Each pass sees only the run and task rows that had landed by its time.
    Identity is (alert_type, dag_id, execution_date, task_id), nulls equal.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    before = as_of - dt.timedelta(minutes=pass_minutes)
    now = monitor_alerts(_landed_by(dag_runs, as_of), _landed_by(task_instances, as_of),
                         task_failures, dag_config, as_of)
    prev = monitor_alerts(_landed_by(dag_runs, before), _landed_by(task_instances, before),
                          task_failures, dag_config, before).select(
        *[F.col(c).alias(f"p_{c}") for c in ALERT_IDENTITY])
    cond = [now[c].eqNullSafe(prev[f"p_{c}"]) for c in ALERT_IDENTITY]
    return now.join(prev, cond, "left_anti")


def normalized_recipients(col="recipients", fallback=DEFAULT_RECIPIENTS) -> Column:
    """Trimmed, lower-cased, de-duplicated addresses without empties; ``fallback`` when none."""
    cleaned = F.array_distinct(F.filter(F.transform(F.col(col), lambda r: F.lower(F.trim(r))),
                                        lambda r: r.isNotNull() & (r != "")))
    return F.when(F.coalesce(F.size(cleaned), F.lit(0)) > 0, cleaned).otherwise(recipients_lit(fallback))


def alert_digest_by_recipient(dag_runs: DataFrame, task_instances: DataFrame, task_failures: DataFrame,
                              dag_config: DataFrame, job_results: DataFrame,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per recipient: alerts of one pass routed by each DAG's own recipient list."""
    alerts = alert_outbox(dag_runs, task_instances, task_failures, dag_config, job_results, as_of)
    routes = dag_config.select("dag_id", normalized_recipients().alias("to"))
    routed = (alerts.select("dag_id").join(routes, "dag_id", "left")
              .withColumn("to", F.coalesce("to", recipients_lit(DEFAULT_RECIPIENTS))))
    return (routed.select("dag_id", F.explode("to").alias("recipient"))
            .groupBy("recipient")
            .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("dag_id").alias("dags")))


# SQL statements of the alert rules at the default parameters (as_of
# 2026-04-12 12:00:00, 5-minute gap limit, default recipients and base URL).

CURRENT_TASKS = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id
                                               ORDER BY change_id DESC) AS rn FROM task_instances)
  WHERE rn = 1"""

GATE = """
  SELECT c.dag_id, c.max_minutes, l.led FROM dag_config c
  JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC) AS r
        FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date
              ORDER BY change_id DESC) AS rn FROM dag_runs) WHERE rn = 1) WHERE run_type <> 'backfill')
        WHERE r = 1) nb ON nb.dag_id = c.dag_id
  JOIN (SELECT dag_id, max(execution_date) AS led FROM dag_runs GROUP BY 1) l ON l.dag_id = c.dag_id
  WHERE c.is_target AND coalesce(lower(trim(nb.state)) = 'success', false) = false"""

FORM_ENCODE = "replace(replace(replace(url_encode({x}), '%20', '+'), '%2A', '*'), '~', '%7E')"



def log_url_sql(alias: str = "") -> str:
    """SQL text of the log link for the row alias ``alias`` (form-URL-encoded values)."""
    enc = [FORM_ENCODE.format(x=alias + c) for c in ("dag_id", "task_id")]
    when = FORM_ENCODE.format(x=f"strftime({alias}execution_date, '%Y-%m-%dT%H:%M:%S')")
    return (f"'https://scheduler.example.test/log?dag_id=' || {enc[0]} || '&task_id=' || {enc[1]}"
            f" || '&execution_date=' || {when} || '&format=file'")


DEADLINE_ALERTS_SQL = f"""
WITH newest AS (SELECT dag_id, max(execution_date) AS execution_date FROM dag_runs GROUP BY 1)
, cur AS ({CURRENT_TASKS})
, o AS (SELECT c.dag_id, c.execution_date, count(*) AS open_tasks FROM cur c
        JOIN newest n ON n.dag_id = c.dag_id AND n.execution_date = c.execution_date
        WHERE c.end_date IS NULL AND c.task_id <> 'check_dag_status' GROUP BY 1, 2)
SELECT 'deadline' AS alert_type, dag_id, CAST(NULL AS VARCHAR) AS task_id, execution_date,
       TIMESTAMP '2026-04-12 12:00:00' AS as_of, ['oncall@alerts.example.test'] AS recipients,
       dag_id || ': 10:00 deadline missed' AS subject,
       'Run ' || strftime(execution_date, '%Y-%m-%d %H:%M:%S') || ' was due by 10:00 (Europe/London). Tasks without an end: '
         || open_tasks || '.' AS html_content
FROM o
"""

GAP_ALERT_COLUMNS = """'task_gap' AS alert_type, dag_id, next_task_id AS task_id, execution_date,
       TIMESTAMP '2026-04-12 12:00:00' AS as_of, ['oncall@alerts.example.test'] AS recipients,
       dag_id || ': idle before ' || next_task_id AS subject,
       'Idle minutes between ' || task_id || ' (ended ' || strftime(end_date, '%Y-%m-%d %H:%M:%S') || ') and ' || next_task_id
         || ' (began ' || strftime(next_start_date, '%Y-%m-%d %H:%M:%S') || '): '
         || (epoch_us(next_start_date) - epoch_us(end_date)) // 60000000 || ', limit 5.' AS html_content"""

PAIRS = """
  SELECT dag_id, execution_date, task_id, end_date,
         lead(task_id) OVER w AS next_task_id, lead(start_date) OVER w AS next_start_date
  FROM cur WINDOW w AS (PARTITION BY dag_id, execution_date ORDER BY task_order, task_id)"""

TASK_GAP_ALERTS_SQL = f"""
WITH cur AS ({CURRENT_TASKS}), p AS ({PAIRS})
SELECT {GAP_ALERT_COLUMNS} FROM p
WHERE epoch_us(next_start_date) - epoch_us(end_date) > 300000000
"""

OVERRUN_COLUMNS = """'run_overrun' AS alert_type, dag_id, CAST(NULL AS VARCHAR) AS task_id, led AS execution_date,
       TIMESTAMP '2026-04-12 12:00:00' AS as_of, ['oncall@alerts.example.test'] AS recipients,
       dag_id || ': over budget' AS subject,
       'Run ' || strftime(led, '%Y-%m-%d %H:%M:%S') || ' is open for '
         || (epoch_us(TIMESTAMP '2026-04-12 12:00:00') - epoch_us(led)) // 60000000 || ' minutes, budget ' || max_minutes || '.'
         AS html_content"""

RUN_OVERRUN_ALERTS_SQL = f"""
WITH g AS ({GATE})
SELECT {OVERRUN_COLUMNS} FROM g
WHERE max_minutes IS NOT NULL AND max_minutes <> 0
  AND epoch_us(TIMESTAMP '2026-04-12 12:00:00') - epoch_us(led) > CAST(max_minutes AS BIGINT) * 60000000
"""

FAILED_COLUMNS = f"""'task_failed' AS alert_type, c.dag_id, c.task_id, c.execution_date,
       TIMESTAMP '2026-04-12 12:00:00' AS as_of, ['oncall@alerts.example.test'] AS recipients,
       c.dag_id || ': no retries left for ' || c.task_id AS subject,
       'Failed tries in run ' || strftime(c.execution_date, '%Y-%m-%d %H:%M:%S') || ': ' || f.n || ', retries allowed: '
         || c.max_retries || '. Log: ' || {log_url_sql("c.")} AS html_content"""

FAILED_BASE = f"""
WITH cur AS ({CURRENT_TASKS})
, f AS (SELECT dag_id, execution_date, task_id, count(*) AS n, arg_max_null(duration, fail_id) AS last_duration
        FROM task_failures GROUP BY 1, 2, 3)
SELECT {FAILED_COLUMNS}
FROM cur c JOIN dag_config d ON d.dag_id = c.dag_id AND d.is_target
JOIN f ON f.dag_id = c.dag_id AND f.execution_date = c.execution_date AND f.task_id = c.task_id
WHERE lower(trim(c.state)) = 'failed'"""

FAILED_TASK_ALERTS_SQL = FAILED_BASE + " AND f.n > c.max_retries\n"

FAILED_TASK_ALERTS_DURATION_RULE_SQL = (FAILED_BASE
                                        + " AND f.last_duration IS NOT NULL AND f.last_duration >= c.max_retries\n")

JOB_FAILURE_ALERTS_SQL = f"""
SELECT 'job_failed' AS alert_type, dag_id, task_id, execution_date, TIMESTAMP '2026-04-12 12:00:00' AS as_of,
       ['oncall@alerts.example.test'] AS recipients, '{JOB_FAILED_SUBJECT}' AS subject,
       '<pre>' || traceback || '</pre>' AS html_content
FROM job_results WHERE traceback IS NOT NULL
"""

MONITOR_ALERTS_SQL = f"""
WITH g AS ({GATE})
, cur AS (SELECT t.* FROM ({CURRENT_TASKS}) t JOIN g ON g.dag_id = t.dag_id AND g.led = t.execution_date)
, p AS ({PAIRS})
SELECT {GAP_ALERT_COLUMNS} FROM p WHERE epoch_us(next_start_date) - epoch_us(end_date) > 300000000
UNION ALL
SELECT {OVERRUN_COLUMNS} FROM g WHERE max_minutes IS NOT NULL AND max_minutes <> 0
  AND epoch_us(TIMESTAMP '2026-04-12 12:00:00') - epoch_us(led) > CAST(max_minutes AS BIGINT) * 60000000
UNION ALL
SELECT * FROM ({FAILED_TASK_ALERTS_SQL})
"""


def monitor_alerts_sql(as_of: str, runs: str = "dag_runs", tasks: str = "task_instances") -> str:
    """The monitor's SQL at another ``as_of`` over the given run and task relations."""
    return (MONITOR_ALERTS_SQL.replace("TIMESTAMP '2026-04-12 12:00:00'", f"TIMESTAMP '{as_of}'")
            .replace("FROM dag_runs", f"FROM {runs}").replace("FROM task_instances", f"FROM {tasks}"))


ALERT_COUNTS_BY_DAG_SQL = f"""
WITH a AS (SELECT * FROM ({DEADLINE_ALERTS_SQL}) UNION ALL SELECT * FROM ({MONITOR_ALERTS_SQL}))
SELECT dag_id, alert_type, count(*) AS alerts FROM a GROUP BY 1, 2
"""

NEW_ALERTS_SINCE_PREVIOUS_PASS_SQL = f"""
WITH runs_now AS (SELECT * FROM dag_runs WHERE landed_at <= TIMESTAMP '2026-04-12 12:00:00')
, tasks_now AS (SELECT * FROM task_instances WHERE landed_at <= TIMESTAMP '2026-04-12 12:00:00')
, runs_prev AS (SELECT * FROM dag_runs WHERE landed_at <= TIMESTAMP '2026-04-12 11:55:00')
, tasks_prev AS (SELECT * FROM task_instances WHERE landed_at <= TIMESTAMP '2026-04-12 11:55:00')
, now AS ({monitor_alerts_sql('2026-04-12 12:00:00', 'runs_now', 'tasks_now')})
, prev AS ({monitor_alerts_sql('2026-04-12 11:55:00', 'runs_prev', 'tasks_prev')})
SELECT * FROM now WHERE NOT EXISTS (
  SELECT 1 FROM prev WHERE prev.alert_type = now.alert_type AND prev.dag_id = now.dag_id
    AND prev.execution_date IS NOT DISTINCT FROM now.execution_date
    AND prev.task_id IS NOT DISTINCT FROM now.task_id)
"""

ALERT_DIGEST_BY_RECIPIENT_SQL = f"""
WITH a AS (SELECT dag_id FROM ({DEADLINE_ALERTS_SQL}) UNION ALL SELECT dag_id FROM ({MONITOR_ALERTS_SQL})
           UNION ALL SELECT dag_id FROM ({JOB_FAILURE_ALERTS_SQL}))
, r AS (SELECT dag_id, list_distinct(list_filter(list_transform(recipients, lambda x: lower(trim(x))),
                                                 lambda x: x IS NOT NULL AND x <> '')) AS rs FROM dag_config)
, routed AS (SELECT a.dag_id, CASE WHEN len(r.rs) > 0 THEN r.rs ELSE ['oncall@alerts.example.test'] END AS rs
             FROM a LEFT JOIN r ON r.dag_id = a.dag_id)
SELECT recipient, count(*) AS alerts, count(DISTINCT dag_id) AS dags
FROM (SELECT dag_id, unnest(rs) AS recipient FROM routed) GROUP BY 1
"""

ALERT_OUTBOX_SQL = f"""
SELECT * FROM ({DEADLINE_ALERTS_SQL})
UNION ALL SELECT * FROM ({MONITOR_ALERTS_SQL})
UNION ALL SELECT * FROM ({JOB_FAILURE_ALERTS_SQL})
"""
