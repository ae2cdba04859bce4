"""Where the time of runs and pools goes: the chain of tasks that decides a run's end, and full pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.columns import US_PER_MINUTE, micros_between, seconds_between
from flowpulse.operators.current import RUN_KEY, TASK_KEY, current_tasks, latest_per_key

US_PER_HOUR = 60 * US_PER_MINUTE


def run_critical_path(task_instances: DataFrame) -> DataFrame:
    """For every run the chain of tasks that decided when it finished, with running and waiting time.

    The chain ends at the task that ended last. Before each task comes the one that ended last of those that
    are earlier in the task order and had ended when it started. A run's tasks, sorted by their end, are
    folded into the chain in one go: the next task in this order that fits is the one that ended last.
    """
    finished = current_tasks(task_instances).where("end_date >= start_date")
    task = F.struct("end_date", "task_order", "task_id", "start_date")

    def extended(path, task):
        first = F.element_at(path, -1)
        fits = (F.size(path) == 0) | ((task["task_order"] < first["task_order"]) & (task["end_date"] <= first["start_date"]))
        return F.when(fits, F.concat(path, F.array(task))).otherwise(path)

    runs = finished.groupBy(*RUN_KEY).agg(F.sort_array(F.collect_list(task), asc=False).alias("tasks"))
    paths = runs.select(*RUN_KEY, F.reverse(F.aggregate("tasks", F.slice("tasks", 1, 0), extended)).alias("path"))
    steps = paths.select(*RUN_KEY, "path", F.posexplode("path").alias("at", "t"))
    before = F.when(F.col("at") > 0, F.get("path", F.col("at") - 1)["end_date"])
    return steps.select(*RUN_KEY, (F.col("at") + 1).alias("position"), "t.task_id", seconds_between("t.start_date", "t.end_date").alias("run_seconds"),
                        seconds_between(before, "t.start_date").alias("wait_seconds"))


def pool_saturation(task_instances: DataFrame, pool_slots: DataFrame) -> DataFrame:
    """Share of each hour in which all slots of a pool were taken, and how many tries waited for one.

    A try waits from its queueing to its start (first tries only) and runs until its end. Its time is cut at
    full hours, so the levels of an hour are added up by themselves however long a try takes.
    """
    tries = latest_per_key(task_instances, [*TASK_KEY, "try_number"])
    running = tries.select("pool", F.col("start_date").alias("begin"), F.col("end_date").alias("end"), F.lit(1).alias("runs"), F.lit(0).alias("waits"))
    waiting = tries.where("try_number = 1").select("pool", F.col("queued_at").alias("begin"), F.col("start_date").alias("end"), F.lit(0), F.lit(1))
    sizes = pool_slots.groupBy("pool").agg(F.sum("slots").alias("slots")).where("slots > 0")

    def hour_of(time):
        return F.date_trunc("hour", time).cast("timestamp_ntz")

    hours = F.sequence(hour_of(F.col("begin")), hour_of(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end"))), F.expr("INTERVAL 1 HOUR"))
    parts = running.union(waiting).where("begin < end").join(sizes.select("pool"), "pool", "left_semi").withColumn("hour", F.explode(hours))
    # Positions in microseconds of the hour.
    begin = F.greatest(micros_between("hour", "begin"), F.lit(0))
    end = F.least(micros_between("hour", "end"), F.lit(US_PER_HOUR))
    changes = parts.select("pool", "hour", F.explode(F.array(
        F.struct(begin.alias("at"), F.col("runs"), F.col("waits")), F.struct(end.alias("at"), (-F.col("runs")).alias("runs"), (-F.col("waits")).alias("waits")))
    ).alias("c")).groupBy("pool", "hour", "c.at").agg(F.sum("c.runs").alias("runs"), F.sum("c.waits").alias("waits"))

    order = Window.partitionBy("pool", "hour").orderBy("at")
    levels = changes.select("pool", "hour", (F.lead("at", 1, US_PER_HOUR).over(order) - F.col("at")).alias("lasts"),
                            F.sum("runs").over(order).alias("running"), F.sum("waits").over(order).alias("waiting"))
    full = F.when(F.col("running") >= F.col("slots"), F.col("lasts")).otherwise(0)
    return (levels.join(sizes, "pool").groupBy("pool", "hour", "slots")
            .agg((F.sum(full) / US_PER_HOUR).alias("saturated_share"), F.max("waiting").alias("peak_queued"),
                 (F.sum(F.col("waiting") * F.col("lasts")) / US_PER_HOUR).alias("avg_queued")))


RUN_CRITICAL_PATH_SQL = """
WITH RECURSIVE cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id ORDER BY change_id DESC) AS rn
                 FROM task_instances) WHERE rn = 1 AND end_date >= start_date)
, pairs AS (
  SELECT x.dag_id, x.execution_date, x.task_id, p.task_id AS before_id,
         row_number() OVER (PARTITION BY x.dag_id, x.execution_date, x.task_id
                            ORDER BY p.end_date DESC, p.task_order DESC, p.task_id DESC) AS r
  FROM cur x JOIN cur p ON p.dag_id = x.dag_id AND p.execution_date = x.execution_date
                        AND p.task_order < x.task_order AND p.end_date <= x.start_date)
, path AS (
  SELECT dag_id, execution_date, task_id, 0 AS back FROM (
    SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date ORDER BY end_date DESC, task_order DESC, task_id DESC) AS r
    FROM cur) WHERE r = 1
  UNION ALL
  SELECT p.dag_id, p.execution_date, p.before_id, path.back + 1
  FROM path JOIN pairs p ON p.dag_id = path.dag_id AND p.execution_date = path.execution_date AND p.task_id = path.task_id AND p.r = 1)
SELECT dag_id, execution_date, CAST(row_number() OVER w AS INTEGER) AS position, task_id,
       (epoch_us(end_date) - epoch_us(start_date)) / 1000000.0 AS run_seconds,
       (epoch_us(start_date) - epoch_us(lag(end_date) OVER w)) / 1000000.0 AS wait_seconds
FROM path JOIN cur USING (dag_id, execution_date, task_id)
WINDOW w AS (PARTITION BY dag_id, execution_date ORDER BY back DESC)
"""

POOL_SATURATION_SQL = """
WITH tries AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id, try_number ORDER BY change_id DESC) AS rn
                 FROM task_instances) WHERE rn = 1)
, iv AS (SELECT pool, start_date AS b, end_date AS e, 1 AS runs FROM tries WHERE start_date < end_date
         UNION ALL SELECT pool, queued_at, start_date, 0 FROM tries WHERE try_number = 1 AND queued_at < start_date)
, sizes AS (SELECT pool, CAST(sum(slots) AS BIGINT) AS slots FROM pool_slots GROUP BY 1 HAVING sum(slots) > 0)
, cut AS (
  SELECT pool, slots, runs, hour, greatest(b, hour) AS b, least(e, hour + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', b), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
        FROM iv JOIN sizes USING (pool)))
, steps AS (SELECT pool, hour, t, lead(t) OVER (PARTITION BY pool, hour ORDER BY t) AS next
            FROM (SELECT pool, hour, b AS t FROM cut UNION SELECT pool, hour, e FROM cut))
, levels AS (
  SELECT s.pool, s.hour, c.slots, epoch_us(s.next) - epoch_us(s.t) AS lasts, sum(c.runs) AS running, sum(1 - c.runs) AS waiting
  FROM steps s JOIN cut c ON c.pool = s.pool AND c.hour = s.hour AND c.b <= s.t AND c.e > s.t
  WHERE s.next IS NOT NULL GROUP BY s.pool, s.hour, s.t, s.next, c.slots)
SELECT pool, hour, slots, sum(CASE WHEN running >= slots THEN lasts ELSE 0 END) / 3600000000.0 AS saturated_share,
       CAST(max(waiting) AS BIGINT) AS peak_queued, sum(waiting * lasts) / 3600000000.0 AS avg_queued
FROM levels GROUP BY 1, 2, 3
"""
