"""Reports for the teams that own the DAGs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.functions.columns import US_PER_MINUTE, micros_between, norm_state
from flowpulse.operators.current import current_runs

#: Stands for the owner of DAGs without settings.
NO_OWNER = "(none)"


def owner_weekly_report(dag_runs: DataFrame, task_failures: DataFrame, dag_config: DataFrame) -> DataFrame:
    """Runs, their outcomes, failed tries and the hours lost to them: by owner and week, by owner, and in all.

    An owner's total has no week, and the grand total no owner either. Weeks begin on Monday. Both logs are
    reduced to one row for each DAG and week before they meet the owners.
    """
    week = F.to_date(F.date_trunc("week", "execution_date")).alias("week")
    state, none = norm_state(), F.lit(0).cast("long")
    runs = current_runs(dag_runs).groupBy("dag_id", week).agg(
        F.count("*").alias("runs"), F.count(F.when(state == "success", 1)).alias("succeeded"), F.count(F.when(state == "failed", 1)).alias("failed"),
        none.alias("failed_tries"), none.alias("lost"))
    tries = task_failures.groupBy("dag_id", week).agg(
        none, none, none, F.count("*"), F.coalesce(F.sum(micros_between("start_date", "end_date")), none))
    owned = runs.union(tries).join(dag_config.select("dag_id", "owner"), "dag_id", "left").withColumn("owner", F.coalesce("owner", F.lit(NO_OWNER)))
    totals = [F.sum(c).alias(c) for c in ("runs", "succeeded", "failed", "failed_tries")]
    report = owned.rollup("owner", "week").agg(*totals, (F.sum("lost") / (60 * US_PER_MINUTE)).alias("lost_hours"))
    return report.where("runs is not null")  # without any rows, Spark still gives a grand total


def budget_proposal(dag_runs: DataFrame, dag_config: DataFrame, one_in: int = 20) -> DataFrame:
    """The least budget in minutes that at most one in ``one_in`` successful runs of a DAG exceeds, beside the present one.

    Backfills don't count. Runs are counted by whole minutes first, so a DAG has few rows however often it runs.
    """
    minutes = F.ceil(micros_between("execution_date", "end_date") / US_PER_MINUTE)
    taken = (current_runs(dag_runs).where((F.col("run_type") != "backfill") & (norm_state() == "success") & F.col("end_date").isNotNull())
             .groupBy("dag_id", F.greatest(minutes, F.lit(1)).alias("minutes")).agg(F.count("*").alias("n")))
    listed = taken.groupBy("dag_id").agg(F.sum("n").alias("runs"), F.sort_array(F.collect_list(F.struct("minutes", "n")), asc=False).alias("taken"))
    # From the longest down: the budget is the first length whose runs can't all be allowed to exceed it.
    start = F.struct(F.lit(0).cast("long").alias("over"), F.lit(None).cast("long").alias("budget"))

    def step(so_far, length):
        over = so_far["over"] + length["n"]
        found = so_far["budget"].isNull() & (over * one_in > F.col("runs"))
        return F.struct(over.alias("over"), F.when(found, length["minutes"]).otherwise(so_far["budget"]).alias("budget"))

    budgets = listed.join(dag_config.select("dag_id", "max_minutes"), "dag_id", "left")
    exceeded = F.aggregate("taken", F.lit(0).cast("long"), lambda n, t: n + F.when(t["minutes"] > F.col("max_minutes"), t["n"]).otherwise(0))
    return budgets.select("dag_id", "runs", "max_minutes", F.when(F.col("max_minutes") != 0, exceeded).otherwise(0).alias("exceeded"),
                          F.aggregate("taken", start, step)["budget"].alias("proposed_minutes"))


OWNER_WEEKLY_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date ORDER BY change_id DESC) AS rn FROM dag_runs) WHERE rn = 1)
, a AS (
  SELECT dag_id, execution_date, 1 AS runs, CAST(lower(trim(state)) = 'success' AS INTEGER) AS ok, CAST(lower(trim(state)) = 'failed' AS INTEGER) AS bad,
         0 AS tries, 0 AS lost FROM cur
  UNION ALL SELECT dag_id, execution_date, 0, 0, 0, 1, epoch_us(end_date) - epoch_us(start_date) FROM task_failures)
SELECT owner, week, CAST(sum(runs) AS BIGINT) AS runs, CAST(coalesce(sum(ok), 0) AS BIGINT) AS succeeded, CAST(coalesce(sum(bad), 0) AS BIGINT) AS failed,
       CAST(sum(tries) AS BIGINT) AS failed_tries, coalesce(sum(lost), 0) / 3600000000.0 AS lost_hours
FROM (SELECT a.*, coalesce(c.owner, '(none)') AS owner, CAST(date_trunc('week', execution_date) AS DATE) AS week FROM a LEFT JOIN dag_config c ON c.dag_id = a.dag_id)
GROUP BY GROUPING SETS ((owner, week), (owner), ())
HAVING count(*) > 0
"""

BUDGET_PROPOSAL_SQL = """
WITH r AS (
  SELECT dag_id, epoch_us(end_date) - epoch_us(execution_date) AS us
  FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date ORDER BY change_id DESC) AS rn FROM dag_runs)
  WHERE rn = 1 AND run_type <> 'backfill' AND lower(trim(state)) = 'success' AND end_date IS NOT NULL)
, tried AS (SELECT DISTINCT dag_id, greatest(1, CAST(ceil(us / 60000000.0) AS BIGINT)) AS m FROM r UNION SELECT DISTINCT dag_id, 1 FROM r)
, fits AS (SELECT t.dag_id, t.m FROM tried t JOIN r USING (dag_id) GROUP BY 1, 2 HAVING count(*) FILTER (WHERE us > m * 60000000) * 20 <= count(*))
SELECT r.dag_id, count(*) AS runs, c.max_minutes,
       count(*) FILTER (WHERE c.max_minutes <> 0 AND us > CAST(c.max_minutes AS BIGINT) * 60000000) AS exceeded,
       (SELECT min(m) FROM fits WHERE fits.dag_id = r.dag_id) AS proposed_minutes
FROM r LEFT JOIN dag_config c ON c.dag_id = r.dag_id GROUP BY r.dag_id, c.max_minutes
"""
