"""Hand-written boundary cases of the alert rules, the history rows and the availability report."""

from __future__ import annotations

import datetime as dt
import json

from rows import T0, config_rows, empty, failure_rows, run_rows, task_rows, ts

from flowpulse import schemas
from flowpulse.functions.columns import parse_iso_utc
from flowpulse.operators import alerts, catalog, history, jobs, quality, tasks

US = dt.timedelta(microseconds=1)


def _ids(df, col="task_id"):
    return sorted(r[col] for r in df.collect())


def test_gap_limit_is_strict(spark):
    end = ts("2026-01-15 01:00:00")
    rows = task_rows(spark, [
        dict(task_id="a", task_order=1, start_date=T0, end_date=end),
        dict(task_id="b", task_order=2, start_date=end + dt.timedelta(minutes=5), end_date=end + dt.timedelta(hours=1)),
        dict(task_id="c", task_order=3, start_date=end + dt.timedelta(hours=1, minutes=5) + US,
             end_date=end + dt.timedelta(hours=2)),
    ])
    assert _ids(alerts.task_gap_alerts(rows)) == ["c"]


def test_gap_needs_both_times_and_adjacency(spark):
    end = ts("2026-01-15 01:00:00")
    rows = task_rows(spark, [
        dict(task_id="a", task_order=1, start_date=T0, end_date=end),
        # b never starts, so (a, b) has no gap and c is not compared with a
        dict(task_id="b", task_order=2),
        dict(task_id="c", task_order=3, start_date=end + dt.timedelta(hours=1), end_date=end + dt.timedelta(hours=2)),
        # overlap with c: negative gap
        dict(task_id="d", task_order=4, start_date=end + dt.timedelta(minutes=90), end_date=end + dt.timedelta(hours=3)),
    ])
    assert _ids(alerts.task_gap_alerts(rows)) == []
    pairs = {(r.task_id, r.next_task_id): r.gap_minutes for r in tasks.adjacent_task_pairs(rows).collect()}
    assert set(pairs) == {("a", "b"), ("b", "c"), ("c", "d")}
    assert pairs[("a", "b")] is None and pairs[("c", "d")] == -30.0


def test_single_task_run_has_no_pair(spark):
    rows = task_rows(spark, [dict(task_id="only", start_date=T0, end_date=T0)])
    assert tasks.adjacent_task_pairs(rows).count() == 0


def test_latest_change_wins_and_copies_count_once(spark):
    end = ts("2026-01-15 01:00:00")
    rows = task_rows(spark, [
        dict(task_id="a", task_order=1, start_date=T0, end_date=end, change_id=10),
        dict(task_id="b", task_order=2, state="queued", change_id=20),
        dict(task_id="b", task_order=2, state="running", start_date=end + dt.timedelta(minutes=30), change_id=30),
        dict(task_id="b", task_order=2, state="running", start_date=end + dt.timedelta(minutes=30), change_id=30),
    ])
    assert _ids(alerts.task_gap_alerts(rows)) == ["b"]


def _deadline(spark, as_of, open_tasks=("a",), closed=("z",)):
    runs = run_rows(spark, [dict(execution_date=T0)])
    rows = [dict(task_id=t, task_order=i, start_date=T0) for i, t in enumerate(open_tasks)]
    rows += [dict(task_id=t, task_order=9, start_date=T0, end_date=T0) for t in closed]
    return alerts.deadline_alerts(runs, task_rows(spark, rows), as_of=as_of).count()


def test_deadline_in_winter_and_summer(spark):
    assert _deadline(spark, ts("2026-01-20 10:00:00")) == 0
    assert _deadline(spark, ts("2026-01-20 10:00:00") + US) == 1
    assert _deadline(spark, ts("2026-01-20 09:30:00")) == 0
    assert _deadline(spark, ts("2026-07-20 09:30:00")) == 1   # 10:30 in London
    assert _deadline(spark, ts("2026-07-20 23:30:00")) == 0   # 00:30 next day in London


def test_deadline_ignores_the_status_check_task(spark):
    assert _deadline(spark, ts("2026-01-20 12:00:00"), open_tasks=("check_dag_status",)) == 0
    assert _deadline(spark, ts("2026-01-20 12:00:00"), open_tasks=("a", "b", "c")) == 1


def _overrun(spark, minutes, state="running", budget=60):
    as_of = T0 + dt.timedelta(minutes=minutes)
    runs = run_rows(spark, [dict(execution_date=T0, state=state)])
    cfg = config_rows(spark, [dict(max_minutes=budget)])
    return alerts.run_overrun_alerts(runs, cfg, as_of=as_of).count()


def test_overrun_budget_rules(spark):
    assert _overrun(spark, 60) == 0
    assert _overrun(spark, 61) == 1
    assert _overrun(spark, 600, budget=0) == 0
    assert _overrun(spark, 600, budget=None) == 0
    assert _overrun(spark, 600, state="failed") == 1
    assert _overrun(spark, 600, state=None) == 1
    assert _overrun(spark, 600, state=" SUCCESS ") == 0


def test_overrun_times_from_newest_date_including_backfills(spark):
    runs = run_rows(spark, [
        dict(execution_date=T0, state="failed", run_type="scheduled"),
        dict(execution_date=T0 + dt.timedelta(hours=5), state="success", run_type="backfill"),
    ])
    cfg = config_rows(spark, [dict(max_minutes=60)])
    out = alerts.run_overrun_alerts(runs, cfg, as_of=T0 + dt.timedelta(hours=5, minutes=30)).collect()
    assert out == []
    out = alerts.run_overrun_alerts(runs, cfg, as_of=T0 + dt.timedelta(hours=7)).collect()
    assert [r.execution_date for r in out] == [T0 + dt.timedelta(hours=5)]


def _failed(spark, n_records, max_retries=2, rule="attempts", durations=None):
    ti = task_rows(spark, [dict(task_id="t", state="FAILED", max_retries=max_retries)])
    recs = [dict(task_id="t", duration=(durations or [None] * n_records)[i]) for i in range(n_records)]
    tf = failure_rows(spark, recs) if recs else empty(spark, "task_failures")
    cfg = config_rows(spark, [dict()])
    return alerts.failed_task_alerts(ti, tf, cfg, rule=rule).count()


def test_failed_task_retry_rules(spark):
    assert _failed(spark, 0) == 0
    assert _failed(spark, 0, rule="duration") == 0
    assert _failed(spark, 2) == 0
    assert _failed(spark, 3) == 1
    assert _failed(spark, 2, rule="duration", durations=[9, 1]) == 0
    assert _failed(spark, 2, rule="duration", durations=[0, 2]) == 1


def test_monitor_old_failure_on_succeeded_dag_and_dag_without_runs(spark):
    runs = run_rows(spark, [
        dict(execution_date=T0, state="failed"),
        dict(execution_date=T0 + dt.timedelta(days=1), state="success"),
    ])
    ti = task_rows(spark, [dict(task_id="t", state="failed", max_retries=0, execution_date=T0)])
    tf = failure_rows(spark, [dict(task_id="t")])
    cfg = config_rows(spark, [dict(max_minutes=1), dict(dag_id="no_runs", max_minutes=1)])
    out = alerts.monitor_alerts(runs, ti, tf, cfg, as_of=T0 + dt.timedelta(days=3)).collect()
    assert [(r.alert_type, r.dag_id) for r in out] == [("task_failed", "d")]
    assert "/log?dag_id=d&task_id=t&execution_date=2026-01-15T00%3A00%3A00&format=file" in out[0].html_content


def test_job_failure_alert_keeps_traceback(spark):
    tb = "Traceback (most recent call last):\n  x\nValueError: boom <b>"   # made-up traceback
    df = spark.createDataFrame([(1, "d", "t", T0, T0, T0, 1, "cmd", tb), (2, "d", "t", T0, T0, T0, 0, "cmd", None)],
                               schemas.JOB_RESULTS)
    out = alerts.job_failure_alerts(df).collect()
    assert len(out) == 1 and out[0].html_content == f"<pre>{tb}</pre>"


def _payload_frames(spark, run_payload, task_payload, ds="2026-04-11"):
    at = ts("2026-04-11 08:00:00")
    rp = spark.createDataFrame([(1, "d", ds, at, 200, run_payload)], schemas.RUN_PAYLOADS)
    tp = spark.createDataFrame([(2, "d", "r1", ds, at, 200, task_payload)], schemas.TASK_PAYLOADS)
    return rp, tp


def test_history_rows_times_and_durations(spark):
    objs = [
        {"dag_id": "d", "task_id": "a", "start_date": "2026-04-11T00:00:50+00:00",
         "end_date": "2026-04-11T00:01:10+00:00", "state": "success"},
        {"dag_id": "d", "task_id": "b", "start_date": "2026-04-11T00:00:00+00:00",
         "end_date": "2026-04-11T00:05:59+00:00", "state": "success"},
        {"dag_id": "d", "task_id": "it's", "start_date": "2026-04-11T10:00:00+01:00", "end_date": None,
         "state": "running"},
        {"dag_id": "d", "task_id": "q", "start_date": None, "end_date": "", "state": None},
    ]
    run_payload = json.dumps({"dag_runs": [{"dag_run_id": "r1"}], "total_entries": 1})
    for wrap in (False, True):
        body = json.dumps({"task_instances": objs} if wrap else objs)
        rp, tp = _payload_frames(spark, run_payload, body)
        got = {r.task_id: r for r in history.history_rows(rp, tp, as_of=ts("2026-04-12 12:00:00")).collect()}
        assert got["a"].duration == 0.0 and got["b"].duration == 5.0
        assert got["it's"].start_date == ts("2026-04-11 09:00:00")
        assert got["it's"].end_date == ts("2026-04-12 12:00:00")
        assert got["q"].duration is None and got["q"].end_date == ts("2026-04-12 12:00:00")
        assert {r.date for r in got.values()} == {"2026-04-11"}


def test_history_rows_bad_payloads_give_nothing(spark):
    good_tasks = json.dumps([{"dag_id": "d", "task_id": "a", "state": "success"}])
    for run_payload in ('{"dag_runs": []}', '{"dag_runs": [{"dag_run_id": "r1"}', "<html>oops</html>"):
        rp, tp = _payload_frames(spark, run_payload, good_tasks)
        assert history.history_rows(rp, tp).count() == 0
    rp, tp = _payload_frames(spark, '{"dag_runs": [{"dag_run_id": "r1"}]}', '[{"dag_id": "d"')
    assert history.history_rows(rp, tp).count() == 0


def test_availability_keeps_similar_names_apart(spark):
    check = ts("2026-04-12 11:45:00")
    listing = spark.createDataFrame([
        ("marts", "finance_x", check, False), ("marts_finance", "x", check, False),
        ("marts", "gone", check, False), ("marts", "tmp_view", check, True),
    ], schemas.CATALOG_LISTING)
    meta = spark.createDataFrame([
        ("marts", "finance_x", check + dt.timedelta(seconds=5), "MANAGED_TABLE", None, None, check, None, 3, []),
        ("marts", "not_listed", check + dt.timedelta(seconds=5), "MANAGED_TABLE", None, None, check, None, 3, []),
        ("marts_finance", "x", check + dt.timedelta(minutes=15), "MANAGED_TABLE", None, None, check, None, 3, []),
    ], schemas.CATALOG_METADATA)
    got = {(r.database_name, r.table_name): r.status
           for r in catalog.table_availability_report(listing, meta, as_of=ts("2026-04-12 12:00:00")).collect()}
    assert got == {("marts", "finance_x"): "AVAILABLE", ("marts_finance", "x"): "UNAVAILABLE",
                   ("marts", "gone"): "UNAVAILABLE"}
    assert catalog.table_availability_report(empty(spark, "catalog_listing"), meta).count() == 0


def test_concurrency_peak_half_open_intervals(spark):
    h = ts("2026-01-15 10:00:00")
    rows = task_rows(spark, [
        dict(task_id="a", start_date=h - dt.timedelta(minutes=30), end_date=h + dt.timedelta(minutes=10)),
        dict(task_id="b", start_date=h + dt.timedelta(minutes=10), end_date=h + dt.timedelta(minutes=20)),
        dict(task_id="c", start_date=h + dt.timedelta(minutes=15), end_date=h + dt.timedelta(hours=2)),
    ])
    got = {r.hour: r.peak_running for r in tasks.concurrency_peaks(rows).collect()}
    # c ends exactly at h + 2h, so it is not running during that hour.
    assert got == {h - dt.timedelta(hours=1): 1, h: 2, h + dt.timedelta(hours=1): 1}


def test_live_catalog_listing(spark, tmp_path):
    from flowpulse.sources.catalog import spark_catalog_listing
    spark.sql("CREATE DATABASE IF NOT EXISTS listing_db_a")
    spark.sql(f"CREATE TABLE IF NOT EXISTS listing_db_a.t1 (x INT) USING parquet LOCATION '{tmp_path}/t1'")
    spark.range(1).createOrReplaceTempView("listing_tmp_view")
    rows = spark_catalog_listing(spark, ["listing_db_a"], "2026-04-12 12:00:00").collect()
    listed = {(r.database_name, r.table_name, r.is_temporary) for r in rows}
    assert ("listing_db_a", "t1", False) in listed
    assert all(r.is_temporary for r in rows if r.table_name == "listing_tmp_view")


def test_jobs_switch_a_non_utc_session_to_utc(spark, data_dir):
    from flowpulse.plans import batch
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        assert batch.latest_execution_date(spark, f"{data_dir}/sf0.001").count() > 0
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_last_failure_keeps_a_null_duration(spark):
    from flowpulse.operators import failures
    tf = failure_rows(spark, [dict(task_id="t", fail_id=1, duration=9), dict(task_id="t", fail_id=2, duration=None)])
    row = failures.last_failure_per_task(tf).collect()[0]
    assert (row.n_failures, row.last_fail_id, row.last_duration) == (2, 2, None)
    assert _failed(spark, 2, rule="duration", durations=[9, None]) == 0


def test_a_successful_run_without_tasks_is_incomplete(spark):
    other = ts("2026-01-16 00:00:00")
    runs = run_rows(spark, [dict(state="success"), dict(state=" Success", execution_date=other), dict(dag_id="unknown", state="success")])
    got = quality.incomplete_runs(runs, task_rows(spark, [dict(task_id="a"), dict(task_id="b", task_order=2)])).collect()
    assert [(r.execution_date, r.tasks_seen, r.tasks_expected) for r in got] == [(other, 0, 2)]


def test_a_time_needs_a_date(spark):
    texts = ["10:00:00", "2026-03-01T10:00:00+01:00", "2026-03-01 10:00:00Z", "2026-03-01", "soon", "", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = [r.u for r in df.select("k", parse_iso_utc("t").alias("u")).orderBy("k").collect()]
    assert got == [None, ts("2026-03-01 09:00:00"), ts("2026-03-01 10:00:00"), None, None, None, None]


def test_tracebacks_that_differ_in_names_and_causes_are_one_cluster(spark):
    # Made-up tracebacks.
    error = "org.apache.spark.sql.AnalysisException: Table {} not found in run 17"
    tracebacks = [error.format("marts.orders"), error.format("staging.users") + "\nCaused by: java.io.IOException: disk 3",
                  error.format("`marts`"), "java.lang.OutOfMemoryError: Java heap space"]
    rows = spark.createDataFrame([(k, "d", t, T0) for k, t in enumerate(tracebacks)],
                                 "result_id long, dag_id string, traceback string, finished_at timestamp_ntz")
    got = {r.signature: r.failures for r in jobs.traceback_near_duplicates(rows).collect()}
    assert got == {"org.apache.spark.sql.AnalysisException": 3, "java.lang.OutOfMemoryError": 1}


def test_alerts_carry_their_facts(spark):
    end = ts("2026-01-15 01:00:00")
    rows = task_rows(spark, [dict(task_id="a", task_order=1, start_date=T0, end_date=end),
                             dict(task_id="b", task_order=2, start_date=end + dt.timedelta(minutes=7, seconds=50))])
    gap = alerts.task_gap_alerts(rows).first()
    assert "): 7, limit 5" in gap.html_content and "2026-01-15 01:00:00" in gap.html_content
    failed = alerts.failed_task_alerts(task_rows(spark, [dict(state="failed")]), failure_rows(spark, [{}, {}]), config_rows(spark, [{}])).first()
    assert ": 2, retries allowed: 1." in failed.html_content
