"""flowpulse: workflow-pipeline health analytics on Spark.

From exported scheduler tables (run and task-instance change logs, failure
records, monitor settings, raw REST payloads, catalog snapshots and shell-job
results) it builds a task history, a table-availability report and alert rows
for missed deadlines, slow hand-offs between tasks, runs over their budget,
exhausted retries and failed jobs. Every check is a DataFrame transformation
over all workflows at once; streaming variants keep the results current as
change rows land.
"""

__version__ = "0.1.0"
