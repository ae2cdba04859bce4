"""Run-level operators over the ``dag_runs`` change log.

Windows here are partitioned by DAG and ordered by execution date; they run
over current runs (one row per run), which is orders of magnitude smaller
than the task log. Top-1 and top-k selections use ``row_number() <= k``, so
Spark adds a partial ``WindowGroupLimit`` before the shuffle and a DAG with
many runs sends only k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.columns import (
    DEFAULT_AS_OF, SCHEDULE_HOURS, minutes_between, norm_state, schedule_hours, ts_lit,
)
from flowpulse.operators.current import current_runs
from flowpulse.operators.sequence import (
    month_bucket, position, previous_value, running_total, with_frame_context,
)


def latest_execution_date(dag_runs: DataFrame) -> DataFrame:
    """Newest execution date per DAG over all its runs, backfills included."""
    return dag_runs.groupBy("dag_id").agg(F.max("execution_date").alias("latest_execution_date"))


def non_backfill_runs(runs: DataFrame) -> DataFrame:
    """Runs whose run_type is not 'backfill'."""
    return runs.where(F.col("run_type") != "backfill")


def not_succeeded(state="state"):
    """Any state but success after trimming and lower-casing; null counts as not succeeded."""
    return ~F.coalesce(norm_state(state) == "success", F.lit(False))


def target_dags(df: DataFrame, dag_config: DataFrame) -> DataFrame:
    """Rows of monitored DAGs only (``is_target``), as a semi-join on dag_id."""
    return df.join(dag_config.where(F.col("is_target")).select("dag_id"), "dag_id", "left_semi")


def budget_lookup(df: DataFrame, dag_config: DataFrame) -> DataFrame:
    """Attach each DAG's optional minute budget (null when it has no settings)."""
    return df.join(dag_config.select("dag_id", "max_minutes"), "dag_id", "left")


def latest_non_backfill_run(dag_runs: DataFrame) -> DataFrame:
    """Each DAG's newest current run whose run_type is not 'backfill'."""
    runs = non_backfill_runs(current_runs(dag_runs))
    w = Window.partitionBy("dag_id").orderBy(F.col("execution_date").desc())
    return (runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("dag_id", "execution_date", "run_id", "state"))


latest_run = latest_non_backfill_run


def monitor_gate(dag_runs: DataFrame, dag_config: DataFrame) -> DataFrame:
    """Monitored DAGs whose newest non-backfill run has not succeeded.

    ``gate_execution_date`` is that run's date; ``latest_execution_date`` is
    the newest date over all runs, which the gap and overrun checks use.
    DAGs with no runs drop out.
    """
    newest = target_dags(latest_run(dag_runs), dag_config).where(not_succeeded())
    gated = newest.select("dag_id", F.col("execution_date").alias("gate_execution_date"))
    return (budget_lookup(gated, dag_config)
            .join(latest_execution_date(dag_runs), "dag_id")
            .select("dag_id", "gate_execution_date", "latest_execution_date", "max_minutes"))


def over_budget(elapsed, max_minutes) -> "F.Column":
    """Strictly over a non-null, non-zero minute budget."""
    return F.coalesce((max_minutes != 0) & (elapsed > max_minutes), F.lit(False))


def run_budget_status(dag_runs: DataFrame, dag_config: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Minutes since each gated DAG's newest execution date against its budget."""
    gate = monitor_gate(dag_runs, dag_config)
    elapsed = minutes_between("latest_execution_date", ts_lit(as_of))
    return (gate.withColumn("elapsed_minutes", elapsed)
            .select("dag_id", "elapsed_minutes", "max_minutes",
                    over_budget(F.col("elapsed_minutes"), F.col("max_minutes")).alias("over_budget")))


def run_budget_history(dag_runs: DataFrame, dag_config: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every current run of a DAG with a budget, measured against it.

    run_minutes runs from the run's start to its end, or to ``as_of`` while
    it is still open; over_budget uses the same strict rule as the overrun
    alert (a null or zero budget never counts).
    """
    runs = current_runs(dag_runs).join(
        dag_config.where(F.col("max_minutes").isNotNull() & (F.col("max_minutes") != 0))
        .select("dag_id", "max_minutes"), "dag_id")
    minutes = minutes_between("start_date", F.coalesce(F.col("end_date"), ts_lit(as_of)))
    return runs.select("dag_id", "execution_date", "state", minutes.alias("run_minutes"), "max_minutes",
                       F.col("end_date").isNull().alias("still_open")) \
        .withColumn("over_budget", over_budget(F.col("run_minutes"), F.col("max_minutes")))


def dag_daily_outcomes(dag_runs: DataFrame) -> DataFrame:
    """Run outcomes per DAG and UTC day of execution date."""
    s = norm_state("state")
    return (current_runs(dag_runs)
            .groupBy("dag_id", F.to_date("execution_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(s == "success", 1)).alias("succeeded"),
                 F.count(F.when(s == "failed", 1)).alias("failed"))
            .withColumn("other", F.col("runs") - F.col("succeeded") - F.col("failed")))


def failure_streaks(dag_runs: DataFrame) -> DataFrame:
    """Longest run of consecutive failed runs per DAG (gaps and islands).

    The island id of a run is the number of non-failed runs before it, so
    all failed runs of one streak share it; it is a two-level running total
    (see ``sequence``), so a DAG with most of the runs is not one task.
    """
    runs = current_runs(dag_runs).select(
        "dag_id", "execution_date",
        F.coalesce(norm_state("state") == "failed", F.lit(False)).alias("is_failed"))
    islands = (running_total(runs, ["dag_id"], ["execution_date"],
                             F.when(~F.col("is_failed"), 1).otherwise(0).cast("long"), "island",
                             month_bucket())
               .where("is_failed")
               .groupBy("dag_id", "island")
               .agg(F.count(F.lit(1)).cast("int").alias("longest_streak"),
                    F.min("execution_date").alias("streak_start")))
    best = Window.partitionBy("dag_id").orderBy(F.col("longest_streak").desc(), F.col("streak_start"))
    top = (islands.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1)
           .select("dag_id", "longest_streak", "streak_start"))
    dags = runs.select("dag_id").distinct()
    return (dags.join(top, "dag_id", "left")
            .select("dag_id", F.coalesce("longest_streak", F.lit(0)).alias("longest_streak"),
                    "streak_start"))


def mean_time_to_recovery(dag_runs: DataFrame) -> DataFrame:
    """Mean minutes from the first failed run of an episode to the next success.

    Only runs that ended in success or failed take part. An episode starts at
    a failed run that is first or follows a success and recovers at the next
    success; episodes with a null end date, or never recovering, are skipped.
    Positions, previous states and episode numbers come from two-level
    running totals and equi-joins, so no task holds a whole DAG.
    """
    s = norm_state("state")
    runs = (current_runs(dag_runs).withColumn("s", s).where(F.col("s").isin("success", "failed"))
            .select("dag_id", "execution_date", "end_date", "s"))
    runs = position(runs, ["dag_id"], ["execution_date"])
    runs = previous_value(runs, ["dag_id"], "pos", "s", "prev_s")
    starts = (F.col("s") == "failed") & (F.col("prev_s").isNull() | (F.col("prev_s") == "success"))
    runs = running_total(runs.withColumn("is_start", starts), ["dag_id"], ["execution_date"],
                         F.col("is_start").cast("long"), "episode", month_bucket())
    first_fail = (runs.where("is_start")
                  .select("dag_id", "episode", F.col("end_date").alias("fail_end")))
    recoveries = (runs.where((F.col("s") == "success") & (F.col("prev_s") == "failed"))
                  .select("dag_id", "episode", F.col("end_date").alias("ok_end")))
    minutes = minutes_between("fail_end", "ok_end")
    return (recoveries.join(first_fail, ["dag_id", "episode"])
            .where(F.col("fail_end").isNotNull() & F.col("ok_end").isNotNull())
            .groupBy("dag_id")
            .agg(F.count(F.lit(1)).alias("recoveries"), F.avg(minutes).alias("mean_recovery_minutes")))


# Terms kept in the bounded EWMA frame: the weight 0.7**151 of anything older
# is below 1e-23, far under double precision relative to the kept terms.
EWMA_TERMS = 151
# Runs per (DAG, block) window partition; each block also carries the last
# EWMA_TERMS runs of the block before it as context.
EWMA_BLOCK = 4096


def _fold(values, seed, alpha: float):
    return F.aggregate(values, seed.cast("double"),
                       lambda acc, x: F.lit(alpha) * x + F.lit(1.0 - alpha) * acc)


def _ewma_of_first(xs, n, k, alpha: float, terms: int):
    """EWMA of the first ``n`` values of ``xs`` (ending at run number ``k``)."""
    from_first = k <= terms
    whole = _fold(F.slice(xs, 2, F.greatest(n - 1, F.lit(0))), F.get(xs, 0), alpha)
    tail = _fold(F.slice(xs, F.greatest(n - terms + 1, F.lit(1)), F.lit(terms)), F.lit(0.0), alpha)
    return F.when(from_first, whole).otherwise(tail)


def run_duration_ewma(dag_runs: DataFrame, alpha: float = 0.3, factor: float = 2.0,
                      terms: int = EWMA_TERMS, block: int = EWMA_BLOCK) -> DataFrame:
    """EWMA of successful run minutes per DAG; flags runs over ``factor`` x the prior EWMA.

    ewma_1 = x_1, ewma_k = alpha * x_k + (1 - alpha) * ewma_(k-1). The
    recursion is folded with ``aggregate`` over a bounded frame of the last
    ``terms`` runs (older weights vanish below double precision). Runs are
    numbered per DAG with a two-level running count and windowed per
    (DAG, block of ``block`` runs) with the previous block's tail attached,
    so no task holds a whole DAG's history.
    """
    runs = (current_runs(dag_runs)
            .where((norm_state("state") == "success") & F.col("end_date").isNotNull())
            .select("dag_id", "execution_date",
                    minutes_between("start_date", "end_date").alias("run_minutes")))
    runs = position(runs, ["dag_id"], ["execution_date"], "k")
    w = Window.partitionBy("dag_id", "blk").orderBy("k").rowsBetween(-terms, Window.currentRow)
    both = with_frame_context(runs, "k", terms, block).withColumn("xs", F.collect_list("run_minutes").over(w))
    n = F.size("xs")
    k = F.col("k")
    ewma = _ewma_of_first(F.col("xs"), n, k, alpha, terms)
    prior = F.when(k > 1, _ewma_of_first(F.slice("xs", 1, n - 1), n - 1, k - 1, alpha, terms))
    return (both.where("own")
            .select("dag_id", "execution_date", "run_minutes", ewma.alias("ewma_minutes"),
                    F.coalesce(prior.isNotNull() & (F.col("run_minutes") > F.lit(factor) * prior), F.lit(False))
                    .alias("anomalous")))


# Expected slots are generated in chunks of this many steps, so a DAG with a
# very long schedule is spread over many tasks instead of exploding in one.
SLOT_CHUNK = 512


def missing_scheduled_runs(dag_runs: DataFrame, dag_config: DataFrame) -> DataFrame:
    """Scheduled slots between each DAG's first and last run that have no run."""
    cfg = (dag_config.where(F.col("schedule_interval").isin(*SCHEDULE_HOURS))
           .select("dag_id", schedule_hours().alias("step_h")))
    span = (dag_runs.groupBy("dag_id")
            .agg(F.min("execution_date").alias("first"), F.max("execution_date").alias("last"))
            .join(cfg, "dag_id"))
    n_steps = F.floor(minutes_between("first", "last") / (F.col("step_h") * 60)).cast("long")
    chunks = (span.withColumn("n", n_steps)
              .withColumn("c0", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n"),
                                                     F.lit(SLOT_CHUNK).cast("long"))))
              .repartition("dag_id", "c0"))
    slots = (chunks.withColumn("k", F.explode(F.sequence(
                 F.col("c0"), F.least(F.col("c0") + SLOT_CHUNK - 1, F.col("n")))))
             .select("dag_id", F.timestamp_add("HOUR", F.col("k") * F.col("step_h"), F.col("first"))
                     .alias("execution_date")))
    seen = dag_runs.select("dag_id", "execution_date")
    return slots.join(seen, ["dag_id", "execution_date"], "left_anti")


LATEST_EXECUTION_DATE_SQL = """
SELECT dag_id, max(execution_date) AS latest_execution_date FROM dag_runs GROUP BY dag_id
"""

CURRENT_RUNS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date
                                               ORDER BY change_id DESC) AS rn FROM dag_runs)
  WHERE rn = 1)
"""

LATEST_NON_BACKFILL_RUN_SQL = CURRENT_RUNS_SQL + """
SELECT dag_id, execution_date, run_id, state FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC) AS r
  FROM cur WHERE run_type <> 'backfill') WHERE r = 1
"""

MONITOR_GATE_SQL = CURRENT_RUNS_SQL + """
, nb AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC) AS r
  FROM cur WHERE run_type <> 'backfill') WHERE r = 1)
, latest AS (SELECT dag_id, max(execution_date) AS latest_execution_date FROM dag_runs GROUP BY dag_id)
SELECT c.dag_id, nb.execution_date AS gate_execution_date, l.latest_execution_date, c.max_minutes
FROM dag_config c JOIN nb ON nb.dag_id = c.dag_id JOIN latest l ON l.dag_id = c.dag_id
WHERE c.is_target AND coalesce(lower(trim(nb.state)) = 'success', false) = false
"""

RUN_BUDGET_STATUS_SQL = CURRENT_RUNS_SQL + """
, nb AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC) AS r
  FROM cur WHERE run_type <> 'backfill') WHERE r = 1)
, latest AS (SELECT dag_id, max(execution_date) AS led FROM dag_runs GROUP BY dag_id)
, g AS (
  SELECT c.dag_id, c.max_minutes,
         (epoch_us(TIMESTAMP '2026-04-12 12:00:00') - epoch_us(l.led)) / 60000000.0 AS elapsed_minutes
  FROM dag_config c JOIN nb ON nb.dag_id = c.dag_id JOIN latest l ON l.dag_id = c.dag_id
  WHERE c.is_target AND coalesce(lower(trim(nb.state)) = 'success', false) = false)
SELECT dag_id, elapsed_minutes, max_minutes,
       coalesce(max_minutes <> 0 AND elapsed_minutes > max_minutes, false) AS over_budget
FROM g
"""

DAG_DAILY_OUTCOMES_SQL = CURRENT_RUNS_SQL + """
SELECT dag_id, CAST(execution_date AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE lower(trim(state)) = 'success') AS succeeded,
       count(*) FILTER (WHERE lower(trim(state)) = 'failed') AS failed,
       count(*) FILTER (WHERE lower(trim(state)) IS DISTINCT FROM 'success'
                         AND lower(trim(state)) IS DISTINCT FROM 'failed') AS other
FROM cur GROUP BY 1, 2
"""

FAILURE_STREAKS_SQL = CURRENT_RUNS_SQL + """
, f AS (SELECT dag_id, execution_date, coalesce(lower(trim(state)) = 'failed', false) AS bad,
        sum(CASE WHEN coalesce(lower(trim(state)) = 'failed', false) THEN 0 ELSE 1 END)
          OVER (PARTITION BY dag_id ORDER BY execution_date ROWS UNBOUNDED PRECEDING) AS isl FROM cur)
, s AS (SELECT dag_id, isl, count(*) AS n, min(execution_date) AS st FROM f WHERE bad GROUP BY 1, 2)
, b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY n DESC, st) AS r
        FROM s) WHERE r = 1)
SELECT d.dag_id, CAST(coalesce(b.n, 0) AS INTEGER) AS longest_streak, b.st AS streak_start
FROM (SELECT DISTINCT dag_id FROM cur) d LEFT JOIN b ON b.dag_id = d.dag_id
"""

MEAN_TIME_TO_RECOVERY_SQL = CURRENT_RUNS_SQL + """
, r AS (SELECT dag_id, execution_date, end_date, lower(trim(state)) AS s FROM cur
        WHERE lower(trim(state)) IN ('success', 'failed'))
, p AS (SELECT *, lag(s) OVER (PARTITION BY dag_id ORDER BY execution_date) AS ps FROM r)
, e AS (SELECT *, (s = 'failed' AND (ps IS NULL OR ps = 'success')) AS st,
        sum(CASE WHEN s = 'failed' AND (ps IS NULL OR ps = 'success') THEN 1 ELSE 0 END)
          OVER (PARTITION BY dag_id ORDER BY execution_date ROWS UNBOUNDED PRECEDING) AS ep FROM p)
SELECT a.dag_id, count(*) AS recoveries,
       avg((epoch_us(a.end_date) - epoch_us(b.end_date)) / 60000000.0) AS mean_recovery_minutes
FROM e a JOIN e b ON a.dag_id = b.dag_id AND a.ep = b.ep AND b.st
WHERE a.s = 'success' AND a.ps = 'failed' AND a.end_date IS NOT NULL AND b.end_date IS NOT NULL
GROUP BY a.dag_id
"""

MISSING_SCHEDULED_RUNS_SQL = """
WITH cfg AS (SELECT dag_id, CASE schedule_interval WHEN '@hourly' THEN 1 WHEN '@daily' THEN 24
                                  WHEN '@weekly' THEN 168 END AS h
             FROM dag_config WHERE schedule_interval IN ('@hourly', '@daily', '@weekly'))
, span AS (SELECT r.dag_id, min(execution_date) AS f, max(execution_date) AS l, any_value(h) AS h
           FROM dag_runs r JOIN cfg ON cfg.dag_id = r.dag_id GROUP BY r.dag_id)
, slots AS (SELECT dag_id, unnest(generate_series(f, l, to_hours(h))) AS execution_date FROM span)
SELECT dag_id, execution_date FROM slots
EXCEPT SELECT dag_id, execution_date FROM dag_runs
"""

RUN_BUDGET_HISTORY_SQL = CURRENT_RUNS_SQL + """
SELECT cur.dag_id, cur.execution_date, cur.state,
       (epoch_us(coalesce(cur.end_date, TIMESTAMP '2026-04-12 12:00:00')) - epoch_us(cur.start_date)) / 60000000.0
         AS run_minutes,
       c.max_minutes, cur.end_date IS NULL AS still_open,
       coalesce((epoch_us(coalesce(cur.end_date, TIMESTAMP '2026-04-12 12:00:00')) - epoch_us(cur.start_date))
                / 60000000.0 > c.max_minutes, false) AS over_budget
FROM cur JOIN dag_config c ON c.dag_id = cur.dag_id
WHERE c.max_minutes IS NOT NULL AND c.max_minutes <> 0
"""
