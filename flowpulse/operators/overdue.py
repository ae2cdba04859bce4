"""When deadline and overrun alerts fall due, to the microsecond, whether or not a row lands at that time.

Conditions hold over intervals of time, as in ``alert_times``; here they aren't cut to the monitor's passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpulse.functions.columns import DEFAULT_ZONE, EPOCH, local_to_utc, micros_between, ts_lit, utc_to_local
from flowpulse.operators.alert_times import current_during, newest_runs, overlapping
from flowpulse.operators.current import RUN_KEY, TASK_KEY
from flowpulse.operators.runs import budget_lookup, not_succeeded, target_dags
from flowpulse.operators.tasks import run_tasks, unfinished_tasks


class Moments:
    """Microseconds since 1970, for the functions of ``alert_times`` that number the monitor's passes."""

    count = 1 << 62  #: later than any time

    def seeing(self, time) -> Column:
        return micros_between(ts_lit(EPOCH), time)

    def after(self, time) -> Column:
        return self.seeing(time) + 1

    def time(self, number: str) -> Column:
        return F.timestamp_micros(F.col(number)).cast("timestamp_ntz")

    def each(self, spans: DataFrame, changes: DataFrame) -> DataFrame:
        """``spans`` with a row for every moment from ``begin`` to ``end`` at which a run of the DAG changes, as ``begin``."""
        moments = changes.select("dag_id", F.explode(F.array("begin", "end")).alias("moment")).distinct()
        return (spans.join(moments, "dag_id").where(F.col("moment").between(F.col("begin"), F.col("end")))
                .select("dag_id", "end", "date", F.col("moment").alias("begin")))


def overdue_alerts(dag_runs: DataFrame, task_instances: DataFrame, dag_config: DataFrame, deadline_hour: int = 10,
                   zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each deadline and overrun alert that is raised at any time, if no further row lands.

    The conditions are those of ``alerts.deadline_alerts`` and ``alerts.run_overrun_alerts``, applied at every
    moment to the rows landed by then. ``raised_at`` is when an alert is first due: the landing that completes its
    condition or, where time does, the deadline or the end of the budget. That may lie in the future; from the
    moment ``visible_from`` on the alert is raised.
    """
    time = Moments()
    runs = current_during(dag_runs, RUN_KEY, time)
    newest = newest_runs(runs, time).withColumnRenamed("latest", "execution_date")

    def due(spans: DataFrame, alert_type: str, limit: Column) -> DataFrame:
        first = F.greatest("begin", time.after(limit))
        return (spans.withColumns({"visible_from": first, "raised_at": F.greatest(time.time("begin"), limit)}).where("visible_from < end")
                .select(F.lit(alert_type).alias("alert_type"), *RUN_KEY, "visible_from", "raised_at"))

    open_tasks = unfinished_tasks(current_during(run_tasks(task_instances, newest), TASK_KEY, time))
    late = overlapping(newest.drop("scheduled"), open_tasks.select(*RUN_KEY, "begin", "end"), [*RUN_KEY])
    day = F.date_trunc("day", utc_to_local(time.time("begin"), zone)).cast("timestamp_ntz")
    deadlines = due(late, "deadline", local_to_utc(F.timestamp_add("HOUR", F.lit(deadline_hour), day), zone))

    unfinished = target_dags(runs, dag_config).where(not_succeeded()).select(
        "dag_id", F.col("execution_date").alias("scheduled"), "begin", "end")
    gated = budget_lookup(overlapping(newest, unfinished, ["dag_id", "scheduled"]), dag_config).where("max_minutes <> 0")
    overruns = due(gated, "run_overrun", F.timestamp_add("MINUTE", F.col("max_minutes"), F.col("execution_date")))

    return (deadlines.unionByName(overruns).groupBy("alert_type", *RUN_KEY)
            .agg(F.min("visible_from").alias("visible_from"), F.min("raised_at").alias("raised_at"))
            .withColumn("visible_from", time.time("visible_from")))
