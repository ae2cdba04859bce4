"""Learned jobs meet their quality bars on held-out weeks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowpulse.operators.durations import successful_durations
from flowpulse.operators.models import SPLIT_DATE, labelled_instances
from flowpulse.plans import batch
from flowpulse.sources.tables import read_table

KEY = ["dag_id", "execution_date", "task_id"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_forecast_error(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ti = read_table(spark, folder, "task_instances")
    pred = batch.task_duration_forecast(spark, folder)
    actual = successful_durations(ti).where(F.col("execution_date") >= SPLIT_DATE).select(*KEY, "duration_seconds")
    trained = (successful_durations(ti).where(F.col("execution_date") < SPLIT_DATE)
               .select("dag_id", "task_id").distinct())
    expected_rows = actual.join(trained, ["dag_id", "task_id"], "left_semi").count()
    j = pred.join(actual, KEY).toPandas()
    assert len(j) == pred.count() == expected_rows
    assert (j["predicted_seconds"] > 0).all()
    err = np.abs(j["predicted_seconds"] - j["duration_seconds"]) / j["duration_seconds"]
    assert err.median() <= 0.35


def _auc(y, s):
    ranks = pd.Series(s).rank().values
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trouble_prediction_auc(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ti = read_table(spark, folder, "task_instances")
    scored = batch.task_trouble_prediction(spark, folder)
    labels = labelled_instances(ti).where(F.col("execution_date") >= SPLIT_DATE).select(*KEY, "label")
    j = scored.join(labels, KEY).toPandas()
    assert len(j) == scored.count() == labels.count()
    assert j["p_trouble"].between(0, 1).all()
    assert _auc(j["label"].values, j["p_trouble"].values) >= 0.65
