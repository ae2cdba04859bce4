"""End-to-end jobs: read the exports from a folder, run operators, write sinks.

Every job takes ``(spark, folder)`` plus keyword parameters and returns a
DataFrame. Batch jobs are lazy; jobs with a sink (history, report, outbox,
streams) perform their write and return the written rows read back.
"""
