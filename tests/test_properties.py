"""Property tests: random small change logs against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from rows import T0, task_rows

from flowpulse.operators import alerts, tasks

MINUTE = dt.timedelta(minutes=1)

change = st.fixed_dictionaries({
    "dag_id": st.sampled_from(["a", "b"]),
    "day": st.integers(0, 1),
    "task": st.integers(1, 4),
    "change_id": st.integers(1, 40),
    "start": st.one_of(st.none(), st.integers(0, 120)),
    "length": st.one_of(st.none(), st.integers(0, 30)),
})


def _rows(changes):
    out, seen = [], {}
    for c in changes:
        # rows sharing a change_id are exact copies, as in the exports
        c = seen.setdefault(c["change_id"], c)
        start = T0 + c["start"] * MINUTE if c["start"] is not None else None
        end = start + c["length"] * MINUTE if start is not None and c["length"] is not None else None
        out.append(dict(dag_id=c["dag_id"], execution_date=T0 + dt.timedelta(days=c["day"]),
                        task_id=f"t{c['task']}", task_order=c["task"], start_date=start, end_date=end,
                        change_id=c["change_id"]))
    return out


def _expected_gaps(rows, limit=5):
    current = {}
    for r in rows:
        key = (r["dag_id"], r["execution_date"], r["task_id"])
        if key not in current or r["change_id"] > current[key]["change_id"]:
            current[key] = r
    runs = {}
    for r in current.values():
        runs.setdefault((r["dag_id"], r["execution_date"]), []).append(r)
    out = set()
    for (dag, day), rs in runs.items():
        rs.sort(key=lambda r: (r["task_order"], r["task_id"]))
        for a, b in zip(rs, rs[1:]):
            if a["end_date"] and b["start_date"] and b["start_date"] - a["end_date"] > limit * MINUTE:
                out.add((dag, day, b["task_id"]))
    return out, sum(len(rs) - 1 for rs in runs.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=25))
def test_gap_alerts_match_brute_force(spark, changes):
    rows = _rows(changes)
    df = task_rows(spark, rows)
    want, n_pairs = _expected_gaps(rows)
    got = {(r.dag_id, r.execution_date, r.task_id) for r in alerts.task_gap_alerts(df).collect()}
    assert got == want
    assert tasks.adjacent_task_pairs(df).count() == n_pairs


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=30), st.integers(1, 4), st.randoms(use_true_random=False))
def test_merge_law_any_batching_order_and_replay(spark, tmp_path_factory, changes, n_batches, rnd):
    from pyspark.sql import functions as F

    from flowpulse.operators.current import TASK_KEY, current_tasks
    from flowpulse.streaming.upsert import merge_latest
    rows = _rows(changes)
    rnd.shuffle(rows)
    parts = [rows[i::n_batches] for i in range(n_batches)]
    parts = [p for p in parts if p]
    table = str(tmp_path_factory.mktemp("merge") / "table")
    order = list(range(len(parts)))
    rnd.shuffle(order)
    order.append(order[0])  # one batch applied twice
    for batch_id, i in enumerate(order):
        merge_latest(spark, task_rows(spark, parts[i]), table, TASK_KEY, "exec_day",
                     F.to_date("execution_date"), batch_id)
    got = sorted(tuple(r) for r in spark.read.parquet(table).drop("exec_day")
                 .select("dag_id", "execution_date", "task_id", "change_id", "start_date").collect())
    want = sorted(tuple(r) for r in current_tasks(task_rows(spark, rows))
                  .select("dag_id", "execution_date", "task_id", "change_id", "start_date").collect())
    assert got == want
