"""Sequential operators compared with plain-Python versions over the same rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from rows import T0, run_rows

from flowpulse.operators import current, runs
from flowpulse.sources.tables import read_table


def _ewma_sequential(rows, alpha=0.3, factor=2.0):
    out = {}
    by_dag = {}
    for r in rows:
        by_dag.setdefault(r["dag_id"], []).append(r)
    for dag, rs in by_dag.items():
        rs.sort(key=lambda r: r["execution_date"])
        prev = None
        for k, r in enumerate(rs, 1):
            x = (r["end_date"] - r["start_date"]) / dt.timedelta(minutes=1)
            e = x if prev is None else alpha * x + (1 - alpha) * prev
            out[(dag, r["execution_date"])] = (x, e, k > 1 and x > factor * prev)
            prev = e
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ewma_matches_sequential(spark, data_dir, scale):
    dr = read_table(spark, f"{data_dir}/{scale}", "dag_runs")
    cur = [r.asDict() for r in current.current_runs(dr).collect()]
    ok = [r for r in cur if (r["state"] or "").strip().lower() == "success" and r["end_date"] is not None]
    expected = _ewma_sequential(ok)
    got = {(r.dag_id, r.execution_date): (r.run_minutes, r.ewma_minutes, r.anomalous)
           for r in runs.run_duration_ewma(dr).collect()}
    assert set(got) == set(expected)
    for key, (x, e, flag) in expected.items():
        gx, ge, gflag = got[key]
        assert math.isclose(gx, x, rel_tol=1e-9) and math.isclose(ge, e, rel_tol=1e-9) and gflag == flag


def test_ewma_long_history_uses_bounded_frame(spark):
    # 400 made-up daily runs of one DAG: far beyond the frame the EWMA folds.
    rows = []
    for i in range(400):
        start = T0 + dt.timedelta(days=i)
        minutes = 10 + (i % 7) * 3 + (100 if i == 350 else 0)
        rows.append(dict(execution_date=start, start_date=start, end_date=start + dt.timedelta(minutes=minutes),
                         state="success", change_id=i + 1))
    df = run_rows(spark, rows)
    expected = _ewma_sequential([r | {"dag_id": "d"} for r in rows])
    for block in (runs.EWMA_BLOCK, 160):
        got = {r.execution_date: (r.ewma_minutes, r.anomalous)
               for r in runs.run_duration_ewma(df, block=block).collect()}
        assert len(got) == len(expected)
        for (_, day), (_, e, flag) in expected.items():
            assert math.isclose(got[day][0], e, rel_tol=1e-12) and got[day][1] == flag
        assert sum(f for _, f in got.values()) >= 1


def test_two_level_running_total_equals_one_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from flowpulse.operators.sequence import month_bucket, running_total
    # made-up rows: one hot key across 14 months, a few small keys
    data = [("hot", T0 + dt.timedelta(hours=7 * i), i % 3) for i in range(1500)]
    data += [(f"k{j}", T0 + dt.timedelta(days=40 * i), 1) for j in range(5) for i in range(4)]
    df = spark.createDataFrame(data, "key string, execution_date timestamp_ntz, v int")
    got = running_total(df, ["key"], ["execution_date"], F.col("v").cast("long"), "rt", month_bucket())
    w = Window.partitionBy("key").orderBy("execution_date")
    want = df.withColumn("rt", F.sum(F.col("v").cast("long")).over(w))
    assert sorted(got.collect()) == sorted(want.collect())
