"""Outcomes of shell-launched Spark jobs: failure rates, signatures, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rewrites that turn a traceback into a template shared by its near copies.
# Applied in order to every kept line: (pattern, replacement).
TEMPLATE_RULES = (
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<uuid>"),
    (r"0x[0-9a-fA-F]+", "<hex>"),
    (r"(?:[A-Za-z]:)?(?:/[^/\s'\",:()]+)+/?", "<path>"),
    (r"`[^`]*`|'[^']*'|\"[^\"]*\"", "<name>"),
    (r"(?<![\w.])[a-z_][a-z0-9_]*(?:\.[a-z_][a-z0-9_]*)+(?![\w.])", "<name>"),
    (r"(?i)\b(table|view) +[\w.]+", "$1 <name>"),
    (r"(?<![\w.])[A-Za-z][A-Za-z0-9]*(?:_[A-Za-z0-9]+)+(?![\w.=(])", "<name>"),
    (r"\d+(?:\.\d+)?", "<n>"),
    (r"[ \t]+", " "),
)

# JVM stack frames, their elision markers and nested causes carry no identity of the failure.
FRAME_LINE = r"^\s+at\s|^\s*\.\.\. \d+ more|^\s*Caused by: "


def failed_tries(job_results: DataFrame) -> DataFrame:
    return job_results.where(F.col("traceback").isNotNull())


def traceback_signature(tb="traceback"):
    """Exception class of a traceback.

    The text before the first ': ' on the first line that does not start
    with white space, does not start with 'Traceback' and contains ': '.
    """
    lines = F.split(F.col(tb), "\n")
    qualifying = F.filter(lines, lambda ln: ~ln.rlike(r"^\s") & ~ln.startswith("Traceback")
                          & ln.contains(": "))
    first = F.get(qualifying, 0)
    return F.substring_index(first, ": ", 1)


def job_failure_signatures(job_results: DataFrame) -> DataFrame:
    return (failed_tries(job_results).withColumn("signature", traceback_signature())
            .groupBy("signature")
            .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("dag_id").alias("dags"),
                 F.min("finished_at").alias("first_seen"), F.max("finished_at").alias("last_seen")))


def job_failure_rate(job_results: DataFrame) -> DataFrame:
    return (job_results.groupBy("dag_id", "task_id")
            .agg(F.count(F.lit(1)).alias("tries"), F.count("traceback").alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("tries")))


def traceback_template(tb="traceback"):
    """The whole traceback without frames and causes, with names, ids, paths and numbers masked."""
    lines = F.filter(F.split(F.col(tb), "\n"), lambda ln: ~ln.rlike(FRAME_LINE))

    def mask(ln):
        for pattern, repl in TEMPLATE_RULES:
            ln = F.regexp_replace(ln, pattern, repl)
        return F.trim(ln)

    return F.array_join(F.filter(F.transform(lines, mask), lambda ln: ln != ""), "\n")


def traceback_near_duplicates(job_results: DataFrame) -> DataFrame:
    """Clusters of failed tries whose tracebacks differ only in names, ids, paths, numbers and nested causes.

    Every traceback is reduced to its template; equal templates form a
    cluster. The grouping is an ordinary aggregation, so a cluster holding
    most failures is combined map-side and no pairwise comparison is made.
    """
    t = (failed_tries(job_results)
         .withColumn("template", traceback_template())
         .withColumn("cluster_id", F.xxhash64("template"))
         .withColumn("signature", traceback_signature()))
    return (t.groupBy("cluster_id", "template")
            .agg(F.min_by("signature", "result_id").alias("signature"), F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("dag_id").alias("dags"),
                 F.min("result_id").alias("example_result_id"),
                 F.min("finished_at").alias("first_seen"), F.max("finished_at").alias("last_seen"))
            .select("cluster_id", "signature", "failures", "dags", "example_result_id", "first_seen", "last_seen",
                    "template"))


JOB_FAILURE_RATE_SQL = """
SELECT dag_id, task_id, count(*) AS tries, count(traceback) AS failed,
       count(traceback)::DOUBLE / count(*) AS failure_rate FROM job_results GROUP BY 1, 2
"""

JOB_FAILURE_SIGNATURES_SQL = """
WITH l AS (SELECT result_id, dag_id, finished_at, unnest(string_split(traceback, chr(10))) AS line,
                  generate_subscripts(string_split(traceback, chr(10)), 1) AS i
           FROM job_results WHERE traceback IS NOT NULL)
, s AS (SELECT result_id, arg_min(split_part(line, ': ', 1), i) AS signature FROM l
        WHERE NOT regexp_matches(line, '^\\s') AND NOT starts_with(line, 'Traceback')
          AND contains(line, ': ') GROUP BY 1)
SELECT s.signature, count(*) AS failures, count(DISTINCT j.dag_id) AS dags,
       min(j.finished_at) AS first_seen, max(j.finished_at) AS last_seen
FROM job_results j LEFT JOIN s ON s.result_id = j.result_id
WHERE j.traceback IS NOT NULL GROUP BY 1
"""
