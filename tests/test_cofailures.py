"""Groups of tasks that fail together, against all sets of tasks in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from flowpulse.operators.cofailures import tasks_failing_together
from rows import T0, empty, failure_rows


def plain_groups(fails, min_runs, min_percent):
    found = set()
    for dag in {d for d, _, _ in fails}:
        runs = {}
        for d, run, task in fails:
            if d == dag:
                runs.setdefault(task, set()).add(run)
        every = len(set().union(*runs.values()))
        for size in range(2, len(runs) + 1):
            for tasks in combinations(sorted(runs), size):
                common = set.intersection(*(runs[t] for t in tasks))
                closed = all(not common <= runs[t] for t in runs.keys() - set(tasks))
                if closed and len(common) >= max(min_runs, 1) and 100 * len(common) >= min_percent * every:
                    found.add((dag, tasks, len(common), len(common) / max(len(runs[t]) for t in tasks)))
    return found


def test_groups_are_those_of_all_sets(spark):
    rng = random.Random(2)
    fails = [(dag, run, task) for dag in ("d", "e") for run in range(40) for task in "abcdefg" if rng.random() < 0.35]
    fails += [("d", run, task) for run in range(50, 56) for task in ("x", "y", "z")] + [("e", 3, "once"), ("rare", 1, "a"), ("rare", 1, "b")]
    rows = [dict(dag_id=d, execution_date=T0 + dt.timedelta(days=run), task_id=task) for d, run, task in fails + fails[:30]]
    for min_runs, min_percent in ((3, 1), (4, 15)):
        got = tasks_failing_together(failure_rows(spark, rows), min_runs, min_percent).collect()
        assert {(r.dag_id, tuple(r.tasks), r.runs, r.confidence) for r in got} == plain_groups(fails, min_runs, min_percent)
        assert len(got) == len({(r.dag_id, tuple(r.tasks)) for r in got}) > 5
    assert tasks_failing_together(empty(spark, "task_failures")).collect() == []
