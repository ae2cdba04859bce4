"""Batch jobs over the exported scheduler tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowpulse.functions.columns import DEFAULT_AS_OF, DEFAULT_BASE_URL, DEFAULT_RECIPIENTS
from flowpulse.operators import (
    alert_times, alerts, catalog, cofailures, durations, failures, history, jobs, landing, models, quality, recovery, reports, runs,
    tasks, timing,
)
from flowpulse.session import ensure_utc
from flowpulse.sources import payloads
from flowpulse.sources.tables import read_table


def load_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named exports from ``folder`` with their declared schemas (UTC session)."""
    ensure_utc(spark)
    return [read_table(spark, folder, n) for n in names]


# Runs -----------------------------------------------------------------------

def latest_execution_date(spark, folder):
    """Newest execution date of each DAG over all its runs, backfills included."""
    return runs.latest_execution_date(*load_tables(spark, folder, "dag_runs"))


def latest_non_backfill_run(spark, folder):
    """Each DAG's newest run that is not a backfill, with its current state."""
    return runs.latest_non_backfill_run(*load_tables(spark, folder, "dag_runs"))


def monitor_gate(spark, folder):
    """Monitored DAGs whose newest non-backfill run has not succeeded, with the dates the checks use."""
    return runs.monitor_gate(*load_tables(spark, folder, "dag_runs", "dag_config"))


def run_budget_status(spark, folder, as_of=DEFAULT_AS_OF):
    """Minutes since each gated DAG's newest execution date, against its budget."""
    return runs.run_budget_status(*load_tables(spark, folder, "dag_runs", "dag_config"), as_of=as_of)


def run_budget_history(spark, folder, as_of=DEFAULT_AS_OF):
    """Every run of a DAG with a budget, its run time and whether it went over."""
    return runs.run_budget_history(*load_tables(spark, folder, "dag_runs", "dag_config"), as_of=as_of)


def dag_daily_outcomes(spark, folder):
    """Succeeded, failed and other runs per DAG and day of execution date."""
    return runs.dag_daily_outcomes(*load_tables(spark, folder, "dag_runs"))


def failure_streaks(spark, folder):
    """Longest streak of consecutive failed runs per DAG and where it started."""
    return runs.failure_streaks(*load_tables(spark, folder, "dag_runs"))


def mean_time_to_recovery(spark, folder):
    """How long each DAG takes to get back to a successful run after it starts failing."""
    return runs.mean_time_to_recovery(*load_tables(spark, folder, "dag_runs"))


def run_duration_ewma(spark, folder):
    """Exponentially weighted run time per DAG, flagging runs over twice the running average."""
    return runs.run_duration_ewma(*load_tables(spark, folder, "dag_runs"))


def missing_scheduled_runs(spark, folder):
    """Schedule slots between a DAG's first and last run that have no run."""
    return runs.missing_scheduled_runs(*load_tables(spark, folder, "dag_runs", "dag_config"))


# Tasks ----------------------------------------------------------------------

def adjacent_task_pairs(spark, folder):
    """Each task instance with the next one in its run's task order, and the gap between them."""
    return tasks.adjacent_task_pairs(*load_tables(spark, folder, "task_instances"))


def unfinished_task_runs(spark, folder):
    """Runs that still have unfinished tasks, not counting the status-check task."""
    return tasks.unfinished_task_runs(*load_tables(spark, folder, "task_instances"))


def failed_task_instances(spark, folder):
    """Task instances whose current state is failed, in every run."""
    return tasks.failed_task_instances(*load_tables(spark, folder, "task_instances"))


def task_log_urls(spark, folder, base_url=DEFAULT_BASE_URL):
    """Log link of every failed task instance."""
    return tasks.task_log_urls(*load_tables(spark, folder, "task_instances"), base_url=base_url)


def stuck_queued_tasks(spark, folder, as_of=DEFAULT_AS_OF, max_minutes=30):
    """Task instances queued for longer than the limit without starting."""
    return tasks.stuck_queued_tasks(*load_tables(spark, folder, "task_instances"), as_of, max_minutes)


def retry_delay_compliance(spark, folder):
    """Pause before each retry of a task, against its configured delay."""
    return tasks.retry_delay_compliance(*load_tables(spark, folder, "task_instances", "task_config"))


def zombie_tasks(spark, folder, as_of=DEFAULT_AS_OF, max_hours=6):
    """Task instances that claim to be running but started longer ago than the limit."""
    return tasks.zombie_tasks(*load_tables(spark, folder, "task_instances"), as_of, max_hours)


def run_durations(spark, folder):
    """Wall-clock span, task count, failed and open tasks of every run."""
    return tasks.run_durations(*load_tables(spark, folder, "task_instances"))


def slowest_runs_top10(spark, folder):
    """The ten longest runs of each DAG."""
    return tasks.slowest_runs_top10(*load_tables(spark, folder, "task_instances"))


def flaky_tasks(spark, folder):
    """DAG tasks whose successes sometimes needed a retry."""
    return tasks.flaky_tasks(*load_tables(spark, folder, "task_instances"))


def retry_histogram(spark, folder):
    """Finished task instances by final state and number of tries."""
    return tasks.retry_histogram(*load_tables(spark, folder, "task_instances"))


def dag_task_volume_top10(spark, folder):
    """The ten DAGs with the most task instances."""
    return tasks.dag_task_volume_top10(*load_tables(spark, folder, "task_instances"))


def busy_time_share(spark, folder):
    """Each DAG's task run time and its share of the total."""
    return tasks.busy_time_share(*load_tables(spark, folder, "task_instances"))


def queue_wait_by_pool(spark, folder):
    """Wait between queueing and start, per pool and day."""
    return tasks.queue_wait_by_pool(*load_tables(spark, folder, "task_instances"))


def host_load_daily(spark, folder):
    """Task instances and busy seconds per worker host and day."""
    return tasks.host_load_daily(*load_tables(spark, folder, "task_instances"))


def concurrency_peaks(spark, folder):
    """Peak number of simultaneously running task instances per pool and hour."""
    return tasks.concurrency_peaks(*load_tables(spark, folder, "task_instances"))


def task_state_durations(spark, folder):
    """Time task instances spend in each state (queued, running, waiting to retry ...) per DAG task."""
    return tasks.task_state_durations(*load_tables(spark, folder, "task_instances"))


def run_start_delay(spark, folder):
    """How late each scheduled run started after its interval closed."""
    return tasks.run_start_delay(*load_tables(spark, folder, "task_instances", "dag_config"))


def deadline_history(spark, folder):
    """Whether each daily run finished by 10:00 London time on the next day."""
    return tasks.deadline_history(*load_tables(spark, folder, "task_instances", "dag_config"))


def sla_compliance_daily(spark, folder):
    """Share of daily runs that met the 10:00 London deadline, per deadline day."""
    return tasks.sla_compliance_daily(*load_tables(spark, folder, "task_instances", "dag_config"))


def run_critical_path(spark, folder):
    """For every run, the chain of tasks that decided when it finished, with running and waiting time."""
    return timing.run_critical_path(*load_tables(spark, folder, "task_instances"))


def pool_saturation(spark, folder):
    """Share of each hour in which a pool had all its slots taken, and the depth of its queue."""
    return timing.pool_saturation(*load_tables(spark, folder, "task_instances", "pool_slots"))


# Durations ------------------------------------------------------------------

def task_duration_stats(spark, folder):
    """Count, mean, min, max and deviation of successful run times per DAG task."""
    return durations.task_duration_stats(*load_tables(spark, folder, "task_instances"))


def task_duration_median(spark, folder):
    """Exact median successful run time per DAG task."""
    return durations.task_duration_median(*load_tables(spark, folder, "task_instances"))


def task_duration_percentiles_approx(spark, folder):
    """Approximate median and 95th percentile of successful run times per DAG task."""
    return durations.task_duration_percentiles_approx(*load_tables(spark, folder, "task_instances"))


def task_duration_outliers(spark, folder):
    """Successful instances far above their task's usual run time."""
    return durations.task_duration_outliers(*load_tables(spark, folder, "task_instances"))


def duration_regressions(spark, folder, as_of=DEFAULT_AS_OF):
    """DAG tasks whose median run time over the last week rose well above the weeks before."""
    return durations.duration_regressions(*load_tables(spark, folder, "task_instances"), as_of=as_of)


# Failures and data quality --------------------------------------------------

def last_failure_per_task(spark, folder):
    """Number of failure records and the last record's duration per task instance."""
    return failures.last_failure_per_task(*load_tables(spark, folder, "task_failures"))


def orphan_failures(spark, folder):
    """Failure records that point at no known task instance."""
    return failures.orphan_failures(*load_tables(spark, folder, "task_failures", "task_instances"))


def top_failing_tasks(spark, folder):
    """The twenty DAG tasks with the most failure records."""
    return failures.top_failing_tasks(*load_tables(spark, folder, "task_failures"))


def tasks_failing_together(spark, folder, min_runs=3, min_percent=1):
    """Groups of tasks that keep failing in the same runs, which points to a shared cause."""
    return cofailures.tasks_failing_together(*load_tables(spark, folder, "task_failures"), min_runs, min_percent)


def run_state_mismatch(spark, folder):
    """Runs whose final state disagrees with their tasks' states."""
    return quality.run_state_mismatch(*load_tables(spark, folder, "dag_runs", "task_instances"))


def runs_missing_from_export(spark, folder):
    """Runs that have task rows but no run row."""
    return quality.runs_missing_from_export(*load_tables(spark, folder, "task_instances", "dag_runs"))


def incomplete_runs(spark, folder):
    """Successful runs that recorded fewer tasks than their DAG has."""
    return quality.incomplete_runs(*load_tables(spark, folder, "dag_runs", "task_instances"))


def config_coverage(spark, folder):
    """DAGs running without monitor settings, and settings for DAGs that never run."""
    return quality.config_coverage(*load_tables(spark, folder, "dag_config", "dag_runs"))


def landing_lag_approx(spark, folder):
    """Approximate median and 99th percentile delay between a task change and its landing, per day."""
    return landing.landing_lag_approx(*load_tables(spark, folder, "task_instances"))


def late_change_counts(spark, folder):
    """Task changes per day and how many landed over an hour late."""
    return landing.late_change_counts(*load_tables(spark, folder, "task_instances"))


def distinct_counts_approx(spark, folder):
    """Approximate distinct tasks and runs per DAG, exact for small counts."""
    return landing.distinct_counts_approx(*load_tables(spark, folder, "task_instances"))


# Payloads -------------------------------------------------------------------

def runs_from_payloads(spark, folder):
    """One row per run listed in each usable run-list payload, with its position."""
    return payloads.runs_from_payloads(*load_tables(spark, folder, "run_payloads"))


def first_listed_runs(spark, folder):
    """The first run named in each usable run-list payload."""
    return payloads.first_listed_runs(*load_tables(spark, folder, "run_payloads"))


def tasks_from_payloads(spark, folder):
    """One typed row per task object of each usable task-list payload."""
    return payloads.tasks_from_payloads(*load_tables(spark, folder, "task_payloads")).drop("end_text")


def payload_fields(spark, folder):
    """Every field that the API responses carry, by type, with how often and when it was seen."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    return payloads.payload_fields(*load_tables(spark, folder, "run_payloads", "task_payloads"))


def payload_fetch_health(spark, folder):
    """Fetches, failed statuses, unreadable and usable bodies per source and day."""
    return payloads.payload_fetch_health(*load_tables(spark, folder, "run_payloads", "task_payloads"))


def history_row_count(spark, folder, as_of=DEFAULT_AS_OF):
    """Rows the task history holds after a snapshot of every collector day."""
    return history.history_row_count(*load_tables(spark, folder, "run_payloads", "task_payloads"), as_of)


# Catalog --------------------------------------------------------------------

def table_availability_history(spark, folder):
    """Per catalog table: checks listed, checks unavailable and availability."""
    return catalog.table_availability_history(*load_tables(spark, folder, "catalog_listing", "catalog_metadata"))


def table_outage_intervals(spark, folder):
    """Stretches of consecutive listed checks during which a table was unavailable."""
    return catalog.table_outage_intervals(*load_tables(spark, folder, "catalog_listing", "catalog_metadata"))


def dropped_tables(spark, folder):
    """Tables listed earlier but not at the latest check."""
    return catalog.dropped_tables(*load_tables(spark, folder, "catalog_listing"))


def catalog_changes_between_checks(spark, folder):
    """Tables added to or removed from the listing between consecutive checks."""
    return catalog.catalog_changes_between_checks(*load_tables(spark, folder, "catalog_listing"))


def database_availability_summary(spark, folder):
    """Listed, available and unavailable tables per database and check."""
    return catalog.database_availability_summary(*load_tables(spark, folder, "catalog_listing", "catalog_metadata"))


def stale_tables(spark, folder, as_of=DEFAULT_AS_OF, days=30):
    """Tables whose definition has not changed for longer than the limit."""
    return catalog.stale_tables(*load_tables(spark, folder, "catalog_metadata"), as_of, days)


def catalog_tables(spark, folder, as_of=DEFAULT_AS_OF, databases=None):
    """Non-temporary tables of the configured databases at the latest check."""
    return catalog.catalog_tables(*load_tables(spark, folder, "catalog_listing"), as_of, databases)


# Jobs -----------------------------------------------------------------------

def job_failure_signatures(spark, folder):
    """Failed Spark job tries grouped by exception class."""
    return jobs.job_failure_signatures(*load_tables(spark, folder, "job_results"))


def job_failure_rate(spark, folder):
    """Share of Spark job tries that failed, per DAG task."""
    return jobs.job_failure_rate(*load_tables(spark, folder, "job_results"))


def traceback_near_duplicates(spark, folder):
    """Clusters of failed-job tracebacks that differ only in ids, paths and numbers."""
    return jobs.traceback_near_duplicates(*load_tables(spark, folder, "job_results"))


# Alerts ---------------------------------------------------------------------

def deadline_alerts(spark, folder, as_of=DEFAULT_AS_OF, recipients=DEFAULT_RECIPIENTS):
    """Alerts for DAGs whose newest run still has unfinished tasks after 10:00 London time."""
    return alerts.deadline_alerts(*load_tables(spark, folder, "dag_runs", "task_instances"), as_of, recipients)


def task_gap_alerts(spark, folder, as_of=DEFAULT_AS_OF, max_gap_minutes=5, recipients=DEFAULT_RECIPIENTS):
    """Alerts for consecutive tasks where the later one started over the gap limit after the earlier."""
    return alerts.task_gap_alerts(*load_tables(spark, folder, "task_instances"), as_of, max_gap_minutes, recipients)


def run_overrun_alerts(spark, folder, as_of=DEFAULT_AS_OF, recipients=DEFAULT_RECIPIENTS):
    """Alerts for gated monitored DAGs over their minute budget."""
    return alerts.run_overrun_alerts(*load_tables(spark, folder, "dag_runs", "dag_config"), as_of, recipients)


def failed_task_alerts(spark, folder, as_of=DEFAULT_AS_OF, base_url=DEFAULT_BASE_URL,
                       recipients=DEFAULT_RECIPIENTS):
    """Alerts for failed task instances of monitored DAGs with more failure records than retries."""
    ti, tf, cfg = load_tables(spark, folder, "task_instances", "task_failures", "dag_config")
    return alerts.failed_task_alerts(ti, tf, cfg, as_of, base_url, recipients, rule="attempts")


def failed_task_alerts_duration_rule(spark, folder, as_of=DEFAULT_AS_OF, base_url=DEFAULT_BASE_URL,
                                     recipients=DEFAULT_RECIPIENTS):
    """Failed-task alerts by the literal rule: last record's duration at least the retry limit."""
    ti, tf, cfg = load_tables(spark, folder, "task_instances", "task_failures", "dag_config")
    return alerts.failed_task_alerts(ti, tf, cfg, as_of, base_url, recipients, rule="duration")


def monitor_alerts(spark, folder, as_of=DEFAULT_AS_OF, base_url=DEFAULT_BASE_URL, max_gap_minutes=5,
                   recipients=DEFAULT_RECIPIENTS, subject_prefix=""):
    """The monitor pass: gap alerts of gated newest runs, overruns and exhausted retries."""
    dr, ti, tf, cfg = load_tables(spark, folder, "dag_runs", "task_instances", "task_failures", "dag_config")
    return alerts.monitor_alerts(dr, ti, tf, cfg, as_of, base_url, max_gap_minutes, recipients,
                                 subject_prefix=subject_prefix)


def job_failure_alerts(spark, folder, as_of=DEFAULT_AS_OF, recipients=DEFAULT_RECIPIENTS):
    """Alerts for failed shell-launched Spark jobs, carrying the traceback."""
    return alerts.job_failure_alerts(*load_tables(spark, folder, "job_results"), as_of, recipients)


def alert_counts_by_dag(spark, folder, as_of=DEFAULT_AS_OF):
    """Alerts of each kind per DAG in one pass."""
    dr, ti, tf, cfg = load_tables(spark, folder, "dag_runs", "task_instances", "task_failures", "dag_config")
    return alerts.alert_counts_by_dag(dr, ti, tf, cfg, as_of)


def new_alerts_since_previous_pass(spark, folder, as_of=DEFAULT_AS_OF):
    """Monitor alerts of this pass that the pass five minutes earlier did not raise."""
    dr, ti, tf, cfg = load_tables(spark, folder, "dag_runs", "task_instances", "task_failures", "dag_config")
    return alerts.new_alerts_since_previous_pass(dr, ti, tf, cfg, as_of)


def alert_digest_by_recipient(spark, folder, as_of=DEFAULT_AS_OF):
    """Alerts and DAGs per recipient, routed by each DAG's recipient list."""
    tables = load_tables(spark, folder, "dag_runs", "task_instances", "task_failures", "dag_config", "job_results")
    return alerts.alert_digest_by_recipient(*tables, as_of)


def alert_resolution(spark, folder, first_pass=alert_times.FIRST_PASS, as_of=DEFAULT_AS_OF):
    """When the monitor first raised each alert, and the first later pass that no longer did."""
    tables = load_tables(spark, folder, "dag_runs", "task_instances", "task_failures", "dag_config")
    return alert_times.alert_resolution(*tables, first_pass, as_of)


# Reports --------------------------------------------------------------------

def owner_weekly_report(spark, folder):
    """Runs, outcomes, failed tries and lost hours per owning team and week, with totals."""
    return reports.owner_weekly_report(*load_tables(spark, folder, "dag_runs", "task_failures", "dag_config"))


def budget_proposal(spark, folder, one_in=20):
    """A run budget for every DAG from its own history, beside the hand-set one."""
    return reports.budget_proposal(*load_tables(spark, folder, "dag_runs", "dag_config"), one_in)


def rerun_plan(spark, folder):
    """For each failed run, the task to restart from, how many tasks must run again and for how long."""
    return recovery.rerun_plan(*load_tables(spark, folder, "dag_runs", "task_instances"))


def incident_report(spark, folder):
    """Each failed run with its owner, first failed task, error, blocked tasks and the DAG's next success."""
    return recovery.incident_report(*load_tables(spark, folder, "dag_runs", "task_instances", "task_failures", "job_results", "dag_config"))


def retry_value_by_error(spark, folder):
    """For each kind of job error, how often the next try succeeds and what those tries cost."""
    return recovery.retry_value_by_error(*load_tables(spark, folder, "job_results"))


# Models ---------------------------------------------------------------------

def task_duration_forecast(spark, folder):
    """Forecast run time of each recent successful task instance, learned from history."""
    return models.task_duration_forecast(*load_tables(spark, folder, "task_instances"))


def task_trouble_prediction(spark, folder):
    """Probability that each recent task instance fails or needs a retry, learned from history."""
    return models.task_trouble_prediction(*load_tables(spark, folder, "task_instances"))
