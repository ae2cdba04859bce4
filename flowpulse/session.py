"""Session helpers: a UTC session for local runs and the shared work folder.

All timestamps in the scheduler exports are UTC wall-clock values without a
zone (TIMESTAMP_NTZ). Parsing ISO-8601 text with an offset goes through
Spark's session time zone, so every job runs with the session zone set to UTC
(``ensure_utc`` switches it, with a warning, when it is another zone).
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

log = logging.getLogger(__name__)


def build_session(app_name: str = "flowpulse", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session configured the way the jobs expect.

    On a cluster leave ``master`` unset and let spark-submit decide; the
    shuffle partition count then stays with the cluster default unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Make the session time zone UTC (see module docstring), warning if it was another zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        log.warning("flowpulse sets spark.sql.session.timeZone from %s to UTC: the exports hold UTC "
                    "wall-clock times", zone)
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def limit_batches(spark: SparkSession) -> None:
    """Pass rows to Python workers in batches of about 4 MB, unless the session has a limit of its own.

    By default a batch holds up to 10,000 rows or 64 MB, and every running task keeps several copies
    of it outside the JVM's heap. Results don't depend on it.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, "4m")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, state and job tables go below it, so they survive
    the loss of any executor. When a local session names none, a folder below
    its warehouse directory is set as the checkpoint folder and used instead;
    on a cluster that folder could be on one machine's disk, so it is an error.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_flowpulse_work"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
