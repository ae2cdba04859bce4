"""Task-instance operators over the current state of the task log.

Windows are partitioned by run (dag_id, execution_date): a run holds at most
a DAG's task list, so partitions stay small even when one DAG dominates the
log. Per-DAG and per-pool results come from grouped aggregation, which
combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.columns import (
    DEFAULT_AS_OF, DEFAULT_BASE_URL, DEFAULT_ZONE, SCHEDULE_HOURS, event_time, hours_between, local_to_utc,
    log_url, minutes_between, norm_state, schedule_hours, seconds_between, ts_lit, utc_to_local,
)
from flowpulse.operators.current import TASK_KEY, current_tasks, distinct_changes, latest_per_key

RUN = ["dag_id", "execution_date"]
STATUS_CHECK_TASK = "check_dag_status"


def retry_delay_compliance(task_instances: DataFrame, task_config: DataFrame) -> DataFrame:
    """Each retry with the pause since the failed try before it, and whether the configured delay was kept.

    ``delay_kept`` is null where the task has no delay configured.
    """
    tries = latest_per_key(task_instances, [*TASK_KEY, "try_number"]).withColumn("state", norm_state())
    earlier = Window.partitionBy(*TASK_KEY).orderBy("try_number")
    before = F.lag(F.struct("try_number", "state", "end_date")).over(earlier)
    retries = tries.withColumn("before", before).where(
        (F.col("before.try_number") == F.col("try_number") - 1) & F.col("start_date").isNotNull()
        & F.col("before.end_date").isNotNull() & F.col("before.state").isin("up_for_retry", "failed"))
    gap = seconds_between("before.end_date", "start_date")
    return (retries.join(task_config, ["dag_id", "task_id"], "left")
            .select(*TASK_KEY, "try_number", F.col("before.end_date").alias("failed_at"), F.col("start_date").alias("retried_at"),
                    gap.alias("gap_seconds"), "retry_delay_seconds", (gap >= F.col("retry_delay_seconds")).alias("delay_kept")))


def adjacent_task_pairs(task_instances: DataFrame) -> DataFrame:
    """Each current task instance with the next one present in its run's task order.

    Tasks with null times are not skipped, so A -> B -> C gives (A, B) and
    (B, C) even if B never started. ``gap_minutes`` is signed: negative for
    overlaps, null if either time is null.
    """
    cur = current_tasks(task_instances)
    w = Window.partitionBy(*RUN).orderBy("task_order", "task_id")
    pairs = (cur.select(*RUN, "task_id", "end_date",
                        F.lead("task_id").over(w).alias("next_task_id"),
                        F.lead("start_date").over(w).alias("next_start_date"))
             .where(F.col("next_task_id").isNotNull()))
    return pairs.select(*RUN, "task_id", "next_task_id", "end_date", "next_start_date",
                        minutes_between("end_date", "next_start_date").alias("gap_minutes"))


def run_tasks(task_instances: DataFrame, runs: DataFrame) -> DataFrame:
    """Task rows of the given runs only: a semi-join on (dag_id, execution_date)."""
    return task_instances.join(runs.select(*RUN), RUN, "left_semi")


def unfinished_tasks(tasks: DataFrame, exclude=(STATUS_CHECK_TASK,)) -> DataFrame:
    """Task instances with no end, apart from the status-check task itself."""
    return tasks.where(F.col("end_date").isNull() & ~F.col("task_id").isin(*exclude))


def late_task_starts(task_instances: DataFrame, last_orders: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Succeeded tasks whose next task started too late or has not started, with the time it was due at.

    ``last_orders`` gives each DAG's greatest ``task_order`` as ``last_order``; no task follows that one. A next
    task that gave up because of a failure before it isn't expected to start.
    """
    due = F.timestamp_add("MINUTE", F.lit(max_gap_minutes), F.col("end_date"))
    done = (current_tasks(task_instances).where((norm_state() == "success") & F.col("end_date").isNotNull())
            .select(*RUN, "task_order", F.col("task_id").alias("previous_task_id"), due.alias("due_at")))
    following = task_instances.groupBy(*RUN, (F.col("task_order") - 1).alias("task_order")).agg(
        F.min("start_date").alias("started_at"), F.max(norm_state() == "upstream_failed").alias("given_up"))
    late = F.col("started_at").isNull() | (F.col("started_at") > F.col("due_at"))
    return (done.join(following, [*RUN, "task_order"], "left").where(late & ~F.coalesce("given_up", F.lit(False)))
            .join(last_orders.select("dag_id", "last_order"), "dag_id").where("task_order < last_order")
            .select(*RUN, "previous_task_id", "due_at", "started_at"))


def unfinished_task_runs(task_instances: DataFrame, exclude=(STATUS_CHECK_TASK,)) -> DataFrame:
    """Runs with current task instances that have no end, apart from ``exclude``."""
    return (unfinished_tasks(current_tasks(task_instances), exclude)
            .groupBy(*RUN).agg(F.count(F.lit(1)).alias("unfinished_tasks")))



def failed_tasks(task_instances: DataFrame) -> DataFrame:
    """Current task instances in state 'failed' (not upstream_failed), every run."""
    return current_tasks(task_instances).where(norm_state() == "failed")


def failed_task_instances(task_instances: DataFrame) -> DataFrame:
    return failed_tasks(task_instances).select(
        "dag_id", "execution_date", "task_id", "try_number", "max_retries", "start_date", "end_date")


def task_log_urls(task_instances: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return failed_tasks(task_instances).select(
        "dag_id", "execution_date", "task_id", log_url(base_url).alias("log_url"))


def stuck_queued_tasks(task_instances: DataFrame, as_of=DEFAULT_AS_OF, max_minutes: int = 30) -> DataFrame:
    """Instances still queued, never started, queued more than ``max_minutes`` ago."""
    now = ts_lit(as_of)
    cur = current_tasks(task_instances)
    cutoff = F.timestamp_add("MINUTE", F.lit(-max_minutes), now)
    return (cur.where((norm_state() == "queued") & F.col("start_date").isNull()
                      & (F.col("queued_at") < cutoff))
            .select("dag_id", "execution_date", "task_id", "queued_at",
                    minutes_between("queued_at", now).alias("minutes_waiting")))


def zombie_tasks(task_instances: DataFrame, as_of=DEFAULT_AS_OF, max_hours: int = 6) -> DataFrame:
    """Instances that claim to be running but started more than ``max_hours`` ago."""
    now = ts_lit(as_of)
    cutoff = F.timestamp_add("HOUR", F.lit(-max_hours), now)
    return (current_tasks(task_instances)
            .where((norm_state() == "running") & (F.col("start_date") < cutoff))
            .select("dag_id", "execution_date", "task_id", "start_date", "hostname",
                    hours_between("start_date", now).alias("hours_running")))


def run_durations(task_instances: DataFrame) -> DataFrame:
    """Wall-clock span and task counts of every run from its current instances."""
    cur = current_tasks(task_instances)
    agg = cur.groupBy(*RUN).agg(
        F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end"),
        F.count(F.lit(1)).alias("n_tasks"),
        F.count(F.when(norm_state() == "failed", 1)).alias("n_failed"),
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("n_open"))
    return agg.select(*RUN, "first_start", "last_end",
                      minutes_between("first_start", "last_end").alias("wall_minutes"),
                      "n_tasks", "n_failed", "n_open")


def slowest_runs_top10(task_instances: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest runs of each DAG by wall-clock span (ties: earlier date)."""
    runs = run_durations(task_instances).where(F.col("wall_minutes").isNotNull())
    w = Window.partitionBy("dag_id").orderBy(F.col("wall_minutes").desc(), F.col("execution_date"))
    return (runs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("dag_id", "rank", "execution_date", "wall_minutes"))


def flaky_tasks(task_instances: DataFrame) -> DataFrame:
    """DAG tasks whose successful instances sometimes needed more than one try."""
    ok = norm_state() == "success"
    return (current_tasks(task_instances).groupBy("dag_id", "task_id")
            .agg(F.count(F.when(ok, 1)).alias("successes"),
                 F.count(F.when(ok & (F.col("try_number") > 1), 1)).alias("retried_successes"))
            .where(F.col("retried_successes") >= 1)
            .withColumn("retry_share", F.col("retried_successes") / F.col("successes")))


def retry_histogram(task_instances: DataFrame) -> DataFrame:
    """Count of finished instances by final state and number of tries."""
    return (current_tasks(task_instances).withColumn("final_state", norm_state())
            .where(F.col("final_state").isin("success", "failed"))
            .groupBy("final_state", "try_number").agg(F.count(F.lit(1)).alias("task_instances")))


def top_by_count(counts: DataFrame, order, k: int) -> DataFrame:
    """Global top-k with a 1-based ``rank``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition
    keeps its own k best before a single merge, so nothing unbounded reaches
    one task. The rank window then runs over those k rows only.
    """
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def dag_task_volume_top10(task_instances: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` DAGs with the most distinct task instances."""
    counts = (task_instances.select("dag_id", "execution_date", "task_id").distinct()
              .groupBy("dag_id").agg(F.count(F.lit(1)).alias("task_instances")))
    top = top_by_count(counts, [F.col("task_instances").desc(), F.col("dag_id")], k)
    return top.select(F.col("rank").cast("int"), "dag_id", "task_instances")


def busy_time_share(task_instances: DataFrame) -> DataFrame:
    """Each DAG's task run time and its share of the total over all DAGs.

    The total is a scalar subquery: Spark evaluates it once and folds it in
    as a constant instead of joining every row against it.
    """
    cur = current_tasks(task_instances)
    secs = F.when(F.col("start_date").isNotNull() & F.col("end_date").isNotNull(),
                  seconds_between("start_date", "end_date"))
    per_dag = cur.groupBy("dag_id").agg(F.coalesce(F.sum(secs), F.lit(0.0)).alias("busy_seconds"))
    total = per_dag.agg(F.sum("busy_seconds")).scalar()
    return per_dag.withColumn("share", F.try_divide(F.col("busy_seconds"), total))


def queue_wait_by_pool(task_instances: DataFrame) -> DataFrame:
    """Queue-to-start wait per pool and UTC day of start."""
    cur = current_tasks(task_instances).where(
        F.col("queued_at").isNotNull() & F.col("start_date").isNotNull())
    wait = seconds_between("queued_at", "start_date")
    return (cur.groupBy("pool", F.to_date("start_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(wait).alias("avg_wait_seconds"),
                 F.max(wait).alias("max_wait_seconds")))


def host_load_daily(task_instances: DataFrame) -> DataFrame:
    """Task instances started and busy seconds per worker host and UTC day."""
    cur = current_tasks(task_instances).where(
        F.col("hostname").isNotNull() & F.col("start_date").isNotNull())
    secs = F.when(F.col("end_date").isNotNull(), seconds_between("start_date", "end_date"))
    return (cur.groupBy("hostname", F.to_date("start_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("task_instances"),
                 F.coalesce(F.sum(secs), F.lit(0.0)).alias("busy_seconds")))


def _hour(c: str):
    return F.date_trunc("hour", F.col(c)).cast("timestamp_ntz")


def concurrency_peaks(task_instances: DataFrame) -> DataFrame:
    """Peak number of simultaneously running instances per pool and UTC hour.

    Each instance occupies [start, end). For hour H the level at an instant
    t is C_H (instances started before H and not ended before H) plus the
    net +1/-1 events in [H, t]. The work is keyed by (pool, hour), so a
    busy pool is spread over all of its hours rather than one sweep task.
    """
    iv = (current_tasks(task_instances)
          .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                 & (F.col("end_date") >= F.col("start_date")))
          .select("pool", "start_date", "end_date"))
    # Hours H with start < H <= end: the instance is running just before H.
    first_h = F.timestamp_add("HOUR", F.lit(1), _hour("start_date"))
    carried = (iv.where(first_h <= F.col("end_date"))
               .select("pool", F.explode(F.sequence(first_h, _hour("end_date"),
                                                    F.expr("INTERVAL 1 HOUR"))).alias("hour"))
               .groupBy("pool", "hour").agg(F.count(F.lit(1)).alias("carried")))
    events = (iv.select("pool", F.col("start_date").alias("t"), F.lit(1).alias("d"))
              .unionByName(iv.select("pool", F.col("end_date").alias("t"), F.lit(-1).alias("d")))
              .groupBy("pool", "t").agg(F.sum("d").alias("d"))
              .withColumn("hour", _hour("t")))
    w = (Window.partitionBy("pool", "hour").orderBy("t")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = (events.withColumn("level", F.sum("d").over(w))
             .groupBy("pool", "hour")
             .agg(F.max("level").alias("max_level"), F.min("t").alias("first_t")))
    # Before the first event of the hour the level is C_H itself.
    from_events = F.when(F.col("first_t") > F.col("hour"), F.greatest("max_level", F.lit(0))) \
        .otherwise(F.col("max_level"))
    peaks = (inner.join(carried, ["pool", "hour"], "full")
             .select("pool", "hour",
                     (F.coalesce("carried", F.lit(0)) + F.coalesce(from_events, F.lit(0)))
                     .cast("long").alias("peak_running")))
    return peaks.where(F.col("peak_running") >= 1)


def task_state_durations(task_instances: DataFrame) -> DataFrame:
    """Time task instances spend in each state, per DAG task.

    Each distinct change marks entering its state at its event time (end,
    else start, else queue time). A spell lasts until the instance's next
    change by change_id; spells without both times, or running backwards,
    are left out, as is the last change of an instance (still in that
    state). The window is per task instance, so partitions stay small.
    """
    changes = (distinct_changes(task_instances, ["dag_id", "execution_date", "task_id", "state", "change_id",
                                                 "queued_at", "start_date", "end_date"])
               .withColumn("t", event_time()))
    w = Window.partitionBy("dag_id", "execution_date", "task_id").orderBy("change_id")
    spells = (changes.withColumn("t_next", F.lead("t").over(w))
              .where(F.col("t").isNotNull() & F.col("t_next").isNotNull() & (F.col("t_next") >= F.col("t")))
              .withColumn("secs", seconds_between("t", "t_next")))
    return (spells.groupBy("dag_id", "task_id", F.coalesce(norm_state(), F.lit("unknown")).alias("state"))
            .agg(F.count(F.lit(1)).alias("spells"), F.sum("secs").alias("total_seconds"),
                 F.avg("secs").alias("avg_seconds"), F.max("secs").alias("max_seconds")))


def scheduled_config(dag_config: DataFrame, intervals=tuple(SCHEDULE_HOURS)) -> DataFrame:
    return (dag_config.where(F.col("schedule_interval").isin(*intervals))
            .select("dag_id", schedule_hours().alias("step_h")))


def run_start_delay(task_instances: DataFrame, dag_config: DataFrame) -> DataFrame:
    """Minutes between a scheduled interval's close and its run's first task start."""
    cur = current_tasks(task_instances).where(F.col("start_date").isNotNull())
    firsts = cur.groupBy(*RUN).agg(F.min("start_date").alias("first_start"))
    due = F.timestamp_add("HOUR", F.col("step_h"), F.col("execution_date"))
    return (firsts.join(scheduled_config(dag_config), "dag_id")
            .select(*RUN, "first_start", minutes_between(due, F.col("first_start"))
                    .alias("start_delay_minutes")))


def deadline_history(task_instances: DataFrame, dag_config: DataFrame,
                     deadline_hour: int = 10, zone: str = DEFAULT_ZONE) -> DataFrame:
    """For each daily run: did every task finish by the deadline on the next local day?

    The deadline is ``deadline_hour``:00 wall-clock time in ``zone`` on the
    day after the local date of the execution date, converted to UTC with
    daylight saving applied.
    """
    daily = dag_config.where(F.col("schedule_interval") == "@daily").select("dag_id")
    cur = current_tasks(task_instances).join(daily, "dag_id", "left_semi")
    runs = cur.groupBy(*RUN).agg(
        F.max("end_date").alias("last_end"),
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("open"))
    local_day = F.to_date(utc_to_local("execution_date", zone))
    local_deadline = F.timestamp_add("HOUR", F.lit(deadline_hour),
                                     F.date_add(local_day, 1).cast("timestamp_ntz"))
    return runs.select(
        *RUN,
        F.when(F.col("open") == 0, F.col("last_end")).alias("finished_at"),
        local_to_utc(local_deadline, zone).alias("deadline_utc"),
    ).withColumn("met", F.coalesce(F.col("finished_at") <= F.col("deadline_utc"), F.lit(False)))


def sla_compliance_daily(task_instances: DataFrame, dag_config: DataFrame,
                         zone: str = DEFAULT_ZONE) -> DataFrame:
    """Share of daily runs that met the 10:00 local deadline, per deadline date."""
    hist = deadline_history(task_instances, dag_config, zone=zone)
    return (hist.groupBy(F.to_date(utc_to_local("deadline_utc", zone)).alias("deadline_date"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("met"), 1)).alias("met_runs"))
            .withColumn("met_share", F.col("met_runs") / F.col("runs")))


CURRENT_TASKS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id
                                               ORDER BY change_id DESC) AS rn FROM task_instances)
  WHERE rn = 1)
"""

ADJACENT_TASK_PAIRS_SQL = CURRENT_TASKS_SQL + """
, p AS (SELECT dag_id, execution_date, task_id, end_date,
        lead(task_id) OVER (PARTITION BY dag_id, execution_date ORDER BY task_order, task_id) AS next_task_id,
        lead(start_date) OVER (PARTITION BY dag_id, execution_date ORDER BY task_order, task_id)
          AS next_start_date FROM cur)
SELECT dag_id, execution_date, task_id, next_task_id, end_date, next_start_date,
       (epoch_us(next_start_date) - epoch_us(end_date)) / 60000000.0 AS gap_minutes
FROM p WHERE next_task_id IS NOT NULL
"""

UNFINISHED_TASK_RUNS_SQL = CURRENT_TASKS_SQL + """
SELECT dag_id, execution_date, count(*) AS unfinished_tasks FROM cur
WHERE end_date IS NULL AND task_id <> 'check_dag_status' GROUP BY 1, 2
"""

FAILED_TASK_INSTANCES_SQL = CURRENT_TASKS_SQL + """
SELECT dag_id, execution_date, task_id, try_number, max_retries, start_date, end_date
FROM cur WHERE lower(trim(state)) = 'failed'
"""

STUCK_QUEUED_TASKS_SQL = CURRENT_TASKS_SQL + """
SELECT dag_id, execution_date, task_id, queued_at,
       (epoch_us(TIMESTAMP '2026-04-12 12:00:00') - epoch_us(queued_at)) / 60000000.0 AS minutes_waiting
FROM cur WHERE lower(trim(state)) = 'queued' AND start_date IS NULL
  AND queued_at < TIMESTAMP '2026-04-12 11:30:00'
"""

ZOMBIE_TASKS_SQL = CURRENT_TASKS_SQL + """
SELECT dag_id, execution_date, task_id, start_date, hostname,
       (epoch_us(TIMESTAMP '2026-04-12 12:00:00') - epoch_us(start_date)) / 3600000000.0 AS hours_running
FROM cur WHERE lower(trim(state)) = 'running' AND start_date < TIMESTAMP '2026-04-12 06:00:00'
"""

RUN_DURATIONS_SQL = CURRENT_TASKS_SQL + """
SELECT dag_id, execution_date, min(start_date) AS first_start, max(end_date) AS last_end,
       (epoch_us(max(end_date)) - epoch_us(min(start_date))) / 60000000.0 AS wall_minutes,
       count(*) AS n_tasks, count(*) FILTER (WHERE lower(trim(state)) = 'failed') AS n_failed,
       count(*) FILTER (WHERE end_date IS NULL) AS n_open
FROM cur GROUP BY 1, 2
"""

SLOWEST_RUNS_TOP10_SQL = CURRENT_TASKS_SQL + """
, r AS (SELECT dag_id, execution_date,
        (epoch_us(max(end_date)) - epoch_us(min(start_date))) / 60000000.0 AS wall_minutes
        FROM cur GROUP BY 1, 2)
SELECT dag_id, rank, execution_date, wall_minutes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dag_id ORDER BY wall_minutes DESC, execution_date)
                 AS INTEGER) AS rank
  FROM r WHERE wall_minutes IS NOT NULL) WHERE rank <= 10
"""

FLAKY_TASKS_SQL = CURRENT_TASKS_SQL + """
SELECT dag_id, task_id, count(*) FILTER (WHERE lower(trim(state)) = 'success') AS successes,
       count(*) FILTER (WHERE lower(trim(state)) = 'success' AND try_number > 1) AS retried_successes,
       (count(*) FILTER (WHERE lower(trim(state)) = 'success' AND try_number > 1))::DOUBLE
         / count(*) FILTER (WHERE lower(trim(state)) = 'success') AS retry_share
FROM cur GROUP BY 1, 2
HAVING count(*) FILTER (WHERE lower(trim(state)) = 'success' AND try_number > 1) >= 1
"""

RETRY_HISTOGRAM_SQL = CURRENT_TASKS_SQL + """
SELECT lower(trim(state)) AS final_state, try_number, count(*) AS task_instances
FROM cur WHERE lower(trim(state)) IN ('success', 'failed') GROUP BY 1, 2
"""

DAG_TASK_VOLUME_TOP10_SQL = """
WITH c AS (SELECT dag_id, count(*) AS task_instances FROM
           (SELECT DISTINCT dag_id, execution_date, task_id FROM task_instances) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY task_instances DESC, dag_id) AS INTEGER) AS rank,
       dag_id, task_instances FROM c ORDER BY rank LIMIT 10
"""

BUSY_TIME_SHARE_SQL = CURRENT_TASKS_SQL + """
, d AS (SELECT dag_id, coalesce(sum(CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL
          THEN (epoch_us(end_date) - epoch_us(start_date)) / 1e6 END), 0) AS busy_seconds
        FROM cur GROUP BY 1)
SELECT dag_id, busy_seconds, busy_seconds / (SELECT sum(busy_seconds) FROM d) AS share FROM d
"""

QUEUE_WAIT_BY_POOL_SQL = CURRENT_TASKS_SQL + """
SELECT pool, CAST(start_date AS DATE) AS day, count(*) AS n,
       avg((epoch_us(start_date) - epoch_us(queued_at)) / 1e6) AS avg_wait_seconds,
       max((epoch_us(start_date) - epoch_us(queued_at)) / 1e6) AS max_wait_seconds
FROM cur WHERE queued_at IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2
"""

HOST_LOAD_DAILY_SQL = CURRENT_TASKS_SQL + """
SELECT hostname, CAST(start_date AS DATE) AS day, count(*) AS task_instances,
       coalesce(sum((epoch_us(end_date) - epoch_us(start_date)) / 1e6), 0) AS busy_seconds
FROM cur WHERE hostname IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2
"""

CONCURRENCY_PEAKS_SQL = CURRENT_TASKS_SQL + """
, iv AS (SELECT pool, start_date AS s, end_date AS e FROM cur
         WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date)
, hrs AS (SELECT DISTINCT pool, h FROM (
            SELECT pool, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e),
                                                INTERVAL 1 HOUR)) AS h FROM iv))
, inst AS (SELECT pool, h, h AS t FROM hrs
           UNION SELECT pool, date_trunc('hour', s), s FROM iv)
, lv AS (SELECT i.pool, i.h, i.t, count(iv.s) AS level FROM inst i
         LEFT JOIN iv ON iv.pool = i.pool AND iv.s <= i.t AND i.t < iv.e GROUP BY 1, 2, 3)
SELECT pool, h AS hour, max(level) AS peak_running FROM lv GROUP BY 1, 2 HAVING max(level) >= 1
"""

RUN_START_DELAY_SQL = CURRENT_TASKS_SQL + """
, cfg AS (SELECT dag_id, CASE schedule_interval WHEN '@hourly' THEN 1 WHEN '@daily' THEN 24
                                  WHEN '@weekly' THEN 168 END AS h
          FROM dag_config WHERE schedule_interval IN ('@hourly', '@daily', '@weekly'))
, f AS (SELECT dag_id, execution_date, min(start_date) AS first_start FROM cur
        WHERE start_date IS NOT NULL GROUP BY 1, 2)
SELECT f.dag_id, f.execution_date, f.first_start,
       (epoch_us(f.first_start) - epoch_us(f.execution_date + to_hours(cfg.h))) / 60000000.0
         AS start_delay_minutes
FROM f JOIN cfg ON cfg.dag_id = f.dag_id
"""

DEADLINE_HISTORY_SQL = CURRENT_TASKS_SQL + """
, r AS (SELECT c.dag_id, c.execution_date,
          CASE WHEN count(*) FILTER (WHERE end_date IS NULL) = 0 THEN max(end_date) END AS finished_at
        FROM cur c JOIN dag_config d ON d.dag_id = c.dag_id AND d.schedule_interval = '@daily'
        GROUP BY 1, 2)
, dl AS (SELECT *, timezone('UTC', timezone('Europe/London',
            CAST(CAST(timezone('Europe/London', timezone('UTC', execution_date)) AS DATE) + 1 AS TIMESTAMP)
            + INTERVAL 10 HOUR)) AS deadline_utc FROM r)
SELECT dag_id, execution_date, finished_at, deadline_utc,
       coalesce(finished_at <= deadline_utc, false) AS met FROM dl
"""

SLA_COMPLIANCE_DAILY_SQL = "WITH h AS (" + DEADLINE_HISTORY_SQL.strip() + """)
SELECT CAST(timezone('Europe/London', timezone('UTC', deadline_utc)) AS DATE) AS deadline_date,
       count(*) AS runs, count(*) FILTER (WHERE met) AS met_runs,
       (count(*) FILTER (WHERE met))::DOUBLE / count(*) AS met_share
FROM h GROUP BY 1
"""

TASK_LOG_URLS_SQL = CURRENT_TASKS_SQL + """
SELECT dag_id, execution_date, task_id,
  'https://scheduler.example.test/log?dag_id='
  || replace(replace(replace(url_encode(dag_id), '%20', '+'), '%2A', '*'), '~', '%7E')
  || '&task_id=' || replace(replace(replace(url_encode(task_id), '%20', '+'), '%2A', '*'), '~', '%7E')
  || '&execution_date=' || replace(strftime(execution_date, '%Y-%m-%dT%H:%M:%S'), ':', '%3A')
  || '&format=file' AS log_url
FROM cur WHERE lower(trim(state)) = 'failed'
"""

TASK_STATE_DURATIONS_SQL = """
WITH d AS (SELECT DISTINCT dag_id, execution_date, task_id, state, change_id, queued_at, start_date, end_date
           FROM task_instances)
, e AS (SELECT *, coalesce(end_date, start_date, queued_at) AS t FROM d)
, n AS (SELECT *, lead(t) OVER (PARTITION BY dag_id, execution_date, task_id ORDER BY change_id) AS t_next FROM e)
SELECT dag_id, task_id, coalesce(lower(trim(state)), 'unknown') AS state, count(*) AS spells,
       sum((epoch_us(t_next) - epoch_us(t)) / 1e6) AS total_seconds,
       avg((epoch_us(t_next) - epoch_us(t)) / 1e6) AS avg_seconds,
       max((epoch_us(t_next) - epoch_us(t)) / 1e6) AS max_seconds
FROM n WHERE t IS NOT NULL AND t_next IS NOT NULL AND t_next >= t GROUP BY 1, 2, 3
"""

RETRY_DELAY_COMPLIANCE_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id, try_number
           ORDER BY change_id DESC) AS rn FROM task_instances) WHERE rn = 1)
SELECT n.dag_id, n.execution_date, n.task_id, n.try_number, p.end_date AS failed_at, n.start_date AS retried_at,
       (epoch_us(n.start_date) - epoch_us(p.end_date)) / 1e6 AS gap_seconds, c.retry_delay_seconds,
       (epoch_us(n.start_date) - epoch_us(p.end_date)) / 1e6 >= c.retry_delay_seconds AS delay_kept
FROM t n JOIN t p ON p.dag_id = n.dag_id AND p.execution_date = n.execution_date AND p.task_id = n.task_id
  AND p.try_number = n.try_number - 1
LEFT JOIN task_config c ON c.dag_id = n.dag_id AND c.task_id = n.task_id
WHERE n.start_date IS NOT NULL AND p.end_date IS NOT NULL AND lower(trim(p.state)) IN ('up_for_retry', 'failed')
"""

LATE_TASK_STARTS_SQL = """
WITH done AS (
  SELECT dag_id, execution_date, task_id AS previous_task_id, task_order, end_date + INTERVAL 5 MINUTE AS due_at
  FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id ORDER BY change_id DESC) AS rn FROM task_instances)
  WHERE rn = 1 AND lower(trim(state)) = 'success' AND end_date IS NOT NULL),
following AS (
  SELECT d.dag_id, d.execution_date, d.previous_task_id, d.due_at, min(n.start_date) AS started_at,
         coalesce(bool_or(lower(trim(n.state)) = 'upstream_failed'), false) AS given_up
  FROM done d LEFT JOIN task_instances n
    ON n.dag_id = d.dag_id AND n.execution_date = d.execution_date AND n.task_order = d.task_order + 1
  WHERE d.task_order < (SELECT max(task_order) FROM task_instances a WHERE a.dag_id = d.dag_id)
  GROUP BY ALL)
SELECT dag_id, execution_date, previous_task_id, due_at, started_at FROM following
WHERE (started_at IS NULL OR started_at > due_at) AND NOT given_up AND due_at < (SELECT max(landed_at) FROM task_instances)
"""
