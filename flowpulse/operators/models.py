"""Learned forecasts over task history: run-time forecasts and trouble scores.

Features use only what is known before an instance runs: its identity
(dag, task, operator, pool, retry limit, schedule time) and outcomes of
*earlier* instances of the same task, taken with windows partitioned by
(dag_id, task_id) and framed to end before the current row. Everything is
Spark SQL expressions and Spark ML; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.columns import norm_state, ts_lit
from flowpulse.operators.current import current_tasks
from flowpulse.operators.durations import successful_durations
from flowpulse.operators.sequence import position, with_frame_context
from flowpulse.session import work_dir

TASK = ["dag_id", "task_id"]
SPLIT_DATE = dt.datetime(2026, 4, 5)

# How many earlier successful durations a forecast looks at, and how many
# positions one window partition covers.
FORECAST_HISTORY = 15
FORECAST_BLOCK = 4096


def _array_median(values):
    """Median of a short array: the middle value, or the mean of the two middle ones."""
    xs = F.array_sort(values)
    n = F.size(xs)
    lo = F.get(xs, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(xs, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def task_duration_forecast(task_instances: DataFrame, split=SPLIT_DATE,
                           history: int = FORECAST_HISTORY) -> DataFrame:
    """Forecast run time of each successful instance on or after ``split``.

    The forecast is the median of the task's last ``history`` successful
    durations before the instance (a robust level that follows slow drift),
    scaled by a per-task correction learned on the training period: the
    median ratio of actual to forecast before ``split``.
    """
    ok = successful_durations(task_instances).select(*TASK, "execution_date", "duration_seconds")
    # Several branches read these rows: write them once to the shared
    # checkpoint folder instead of re-deriving current state per branch.
    work_dir(ok.sparkSession)
    ok = ok.checkpoint(eager=True)
    # Earlier durations come from a frame of ``history`` rows per (task, block
    # of positions) with the previous block's tail attached: a task with most
    # of the history is still windowed by many tasks.
    ok = position(ok, TASK, ["execution_date"], "k")
    w = Window.partitionBy(*TASK, "blk").orderBy("k").rowsBetween(-history, -1)
    feats = (with_frame_context(ok, "k", history, FORECAST_BLOCK)
             .withColumn("base", _array_median(F.collect_list("duration_seconds").over(w)))
             .where("own").drop("own", "blk", "k"))
    cut = ts_lit(split)
    train = feats.where((F.col("execution_date") < cut) & F.col("base").isNotNull()
                        & (F.col("base") > 0))
    correction = (train.groupBy(*TASK)
                  .agg(F.percentile_approx(F.col("duration_seconds") / F.col("base"), 0.5, 1000).alias("k")))
    trained_tasks = ok.where(F.col("execution_date") < cut).select(*TASK).distinct()
    test = (feats.where(F.col("execution_date") >= cut)
            .join(trained_tasks, TASK, "left_semi")
            .join(correction, TASK, "left"))
    pred = F.col("base") * F.coalesce(F.least(F.greatest(F.col("k"), F.lit(0.5)), F.lit(2.0)), F.lit(1.0))
    return test.select(*TASK, "execution_date",
                       F.greatest(pred, F.lit(1e-3)).alias("predicted_seconds")) \
        .select("dag_id", "execution_date", "task_id", "predicted_seconds")


def labelled_instances(task_instances: DataFrame) -> DataFrame:
    """Current instances that finished: label 1 when failed or retried."""
    s = norm_state()
    return (current_tasks(task_instances).withColumn("_s", s).where(F.col("_s").isin("success", "failed"))
            .withColumn("label", ((F.col("_s") == "failed") | (F.col("try_number") > 1)).cast("double")))


def _prior_rate(df: DataFrame, keys, name: str, prior_weight: float, base: float) -> DataFrame:
    """Smoothed trouble rate of instances sharing ``keys`` on earlier days.

    Labels are first counted per (keys, day) with a map-side combined
    aggregation; the running totals over days are a window over those daily
    rows only, so a key holding most instances (a busy pool or operator)
    costs one row per day, not one task holding all its instances.
    """
    daily = df.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_k"))
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("_n").over(w), F.lit(0))
    k = F.coalesce(F.sum("_k").over(w), F.lit(0.0))
    rates = daily.select(*keys, "day", ((k + F.lit(prior_weight * base)) / (n + F.lit(prior_weight))).alias(name))
    return df.join(rates, [*keys, "day"], "left")


def task_trouble_prediction(task_instances: DataFrame, split=SPLIT_DATE) -> DataFrame:
    """Probability that an instance on or after ``split`` fails or needs a retry.

    Features are smoothed trouble rates of instances of the same task, DAG,
    operator and pool on earlier days, plus the retry limit; a logistic
    regression fitted on instances before ``split`` combines them.
    """
    lab = labelled_instances(task_instances).select(
        "dag_id", "task_id", "operator", "pool", "max_retries", "execution_date", "label",
        F.to_date("execution_date").alias("day"))
    # Four feature branches read the labelled rows: write them once.
    work_dir(lab.sparkSession)
    lab = lab.checkpoint(eager=True)
    cut = ts_lit(split)
    base = 0.1
    feats = lab
    for keys, name in ((["dag_id", "task_id"], "r_task"), (["dag_id"], "r_dag"),
                       (["operator"], "r_op"), (["pool"], "r_pool")):
        feats = _prior_rate(feats, keys, name, 5.0, base)
    feats = feats.withColumn("retries", F.coalesce(F.col("max_retries"), F.lit(0)).cast("double"))
    cols = ["r_task", "r_dag", "r_op", "r_pool", "retries"]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats).select(
        "dag_id", "execution_date", "task_id", "features", "label")
    # Training and scoring both read the features: write them once as well.
    assembled = assembled.checkpoint(eager=True)
    # The optimiser passes over the training set once per iteration.
    train = (assembled.where(F.col("execution_date") < cut).select("features", "label")
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if train.isEmpty() or train.select("label").distinct().count() < 2:
            # Nothing to learn from: score with the task's smoothed trouble
            # rate of earlier days, itself a probability.
            return (assembled.where(F.col("execution_date") >= cut)
                    .select("dag_id", "execution_date", "task_id",
                            vector_to_array("features")[0].alias("p_trouble")))
        model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=10,
                                   regParam=0.01).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(assembled.where(F.col("execution_date") >= cut))
    return scored.select("dag_id", "execution_date", "task_id",
                         vector_to_array("probability")[1].alias("p_trouble"))
