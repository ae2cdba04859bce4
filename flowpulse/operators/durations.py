"""Duration statistics of successful task instances per DAG task.

Means, deviations and approximate percentiles are mergeable aggregates, so
Spark combines them map-side and a hot task costs no more than a cold one.
Exact medians need order statistics: they use a window sort per task, which
spills to disk rather than buffering a group in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.functions.columns import DEFAULT_AS_OF, norm_state, seconds_between, ts_lit
from flowpulse.operators.current import current_tasks
from flowpulse.operators.sequence import position, value_bucket

TASK = ["dag_id", "task_id"]


def successful_durations(task_instances: DataFrame) -> DataFrame:
    """Current instances in state success with both times, and their duration in seconds."""
    return (current_tasks(task_instances)
            .where((norm_state() == "success") & F.col("start_date").isNotNull()
                   & F.col("end_date").isNotNull())
            .withColumn("duration_seconds", seconds_between("start_date", "end_date")))


def task_duration_stats(task_instances: DataFrame) -> DataFrame:
    d = F.col("duration_seconds")
    return successful_durations(task_instances).groupBy(*TASK).agg(
        F.count(F.lit(1)).alias("n"), F.avg(d).alias("mean_seconds"), F.min(d).alias("min_seconds"),
        F.max(d).alias("max_seconds"), F.stddev_samp(d).alias("stddev_seconds"))


def exact_median(df: DataFrame, keys, value: str, out: str = "median", order_tie: str = "execution_date") -> DataFrame:
    """Exact median of ``value`` per ``keys``: the middle value, or the mean of the two.

    Group sizes come from a map-side combined count. Ranks are two-level
    running counts over (value, ``order_tie``) bucketed on a log scale of
    the value (see ``sequence``), so a group holding most rows is ranked by
    many tasks. Only the one or two middle rows per group reach the final
    aggregation.
    """
    keys = list(keys)
    rows = df.select(*keys, value, order_tie)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = position(rows, keys, [value, order_tie], "_r", value_bucket(value)).join(sizes, keys)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    mid = ranked.where((F.col("_r") == lo) | (F.col("_r") == hi))
    return mid.groupBy(*keys).agg(F.first("_n").alias("n"), F.avg(value).alias(out))


def task_duration_median(task_instances: DataFrame) -> DataFrame:
    med = exact_median(successful_durations(task_instances), TASK, "duration_seconds", "median_seconds")
    return med.select(*TASK, "n", "median_seconds")


def task_duration_percentiles_approx(task_instances: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p95 with a mergeable quantile sketch (rank error <= n/accuracy)."""
    pct = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return (successful_durations(task_instances).groupBy(*TASK)
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
            .select(*TASK, "n", F.col("p")[0].alias("p50_seconds"), F.col("p")[1].alias("p95_seconds")))


def task_duration_outliers(task_instances: DataFrame, min_n: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Successful instances above mean + ``sigmas`` population deviations of their task."""
    ok = successful_durations(task_instances)
    d = F.col("duration_seconds")
    stats = (ok.groupBy(*TASK)
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(d).alias("mean_seconds"),
                  F.stddev_pop(d).alias("stddev_seconds"))
             .where(F.col("_n") >= min_n).drop("_n"))
    return (ok.join(stats, TASK)
            .where(d > F.col("mean_seconds") + F.lit(sigmas) * F.col("stddev_seconds"))
            .select(*TASK, "execution_date", "duration_seconds", "mean_seconds", "stddev_seconds"))


def duration_regressions(task_instances: DataFrame, as_of=DEFAULT_AS_OF, recent_days: int = 7,
                         prior_days: int = 28, min_n: int = 3, ratio: float = 1.5) -> DataFrame:
    """Tasks whose median over the last week rose above ``ratio`` x the three weeks before."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    now = ts_lit(as_of)
    recent_from = F.timestamp_add("DAY", F.lit(-recent_days), now)
    prior_from = F.timestamp_add("DAY", F.lit(-prior_days), now)
    e = F.col("execution_date")
    ok = (successful_durations(task_instances)
          .withColumn("window", F.when((e >= recent_from) & (e < now), "recent")
                      .when((e >= prior_from) & (e < recent_from), "prior"))
          .where(F.col("window").isNotNull()))
    med = exact_median(ok, TASK + ["window"], "duration_seconds", "median")
    pivot = med.groupBy(*TASK).agg(
        F.max(F.when(F.col("window") == "recent", F.col("median"))).alias("recent_median"),
        F.max(F.when(F.col("window") == "prior", F.col("median"))).alias("prior_median"),
        F.max(F.when(F.col("window") == "recent", F.col("n"))).alias("n_recent"),
        F.max(F.when(F.col("window") == "prior", F.col("n"))).alias("n_prior"))
    return (pivot.where((F.col("n_recent") >= min_n) & (F.col("n_prior") >= min_n)
                        & (F.col("prior_median") > 0))
            .withColumn("ratio", F.col("recent_median") / F.col("prior_median"))
            .where(F.col("ratio") > ratio)
            .select(*TASK, "recent_median", "prior_median", "ratio"))


SUCCESSFUL_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id
                                               ORDER BY change_id DESC) AS rn FROM task_instances)
  WHERE rn = 1)
, ok AS (SELECT *, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS duration_seconds FROM cur
         WHERE lower(trim(state)) = 'success' AND start_date IS NOT NULL AND end_date IS NOT NULL)
"""

TASK_DURATION_STATS_SQL = SUCCESSFUL_SQL + """
SELECT dag_id, task_id, count(*) AS n, avg(duration_seconds) AS mean_seconds,
       min(duration_seconds) AS min_seconds, max(duration_seconds) AS max_seconds,
       stddev_samp(duration_seconds) AS stddev_seconds
FROM ok GROUP BY 1, 2
"""

TASK_DURATION_MEDIAN_SQL = SUCCESSFUL_SQL + """
SELECT dag_id, task_id, count(*) AS n, median(duration_seconds) AS median_seconds FROM ok GROUP BY 1, 2
"""

TASK_DURATION_OUTLIERS_SQL = SUCCESSFUL_SQL + """
, s AS (SELECT dag_id, task_id, avg(duration_seconds) AS mean_seconds,
        stddev_pop(duration_seconds) AS stddev_seconds FROM ok GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT ok.dag_id, ok.task_id, ok.execution_date, ok.duration_seconds, s.mean_seconds, s.stddev_seconds
FROM ok JOIN s ON s.dag_id = ok.dag_id AND s.task_id = ok.task_id
WHERE ok.duration_seconds > s.mean_seconds + 3 * s.stddev_seconds
"""

DURATION_REGRESSIONS_SQL = SUCCESSFUL_SQL + """
, w AS (SELECT *, CASE
          WHEN execution_date >= TIMESTAMP '2026-04-05 12:00:00' AND execution_date < TIMESTAMP '2026-04-12 12:00:00'
            THEN 'recent'
          WHEN execution_date >= TIMESTAMP '2026-03-15 12:00:00' AND execution_date < TIMESTAMP '2026-04-05 12:00:00'
            THEN 'prior' END AS win FROM ok)
, m AS (SELECT dag_id, task_id,
          median(duration_seconds) FILTER (WHERE win = 'recent') AS recent_median,
          median(duration_seconds) FILTER (WHERE win = 'prior') AS prior_median,
          count(*) FILTER (WHERE win = 'recent') AS nr, count(*) FILTER (WHERE win = 'prior') AS np
        FROM w GROUP BY 1, 2)
SELECT dag_id, task_id, recent_median, prior_median, recent_median / prior_median AS ratio
FROM m WHERE nr >= 3 AND np >= 3 AND prior_median > 0 AND recent_median / prior_median > 1.5
"""
