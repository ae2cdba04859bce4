"""Fields of API responses, on payloads made up for the test."""

from __future__ import annotations

import datetime as dt

from flowpulse import schemas
from flowpulse.plans import batch
from rows import ts

DAY = ts("2026-03-01 00:00:00")


def fetches(spark, name, payloads):
    rows = [dict(fetch_id=n, dag_id=dag, run_id="r", ds=DAY.date(), fetched_at=DAY + dt.timedelta(hours=n), status_code=status, payload=text)
            for n, (dag, status, text) in enumerate(payloads)]
    schema = schemas.INPUTS[name]
    fixed = {f.name: str if f.dataType.typeName() == "string" else None for f in schema.fields}
    return spark.createDataFrame([tuple(str(r[c]) if fixed[c] and r[c] is not None else r[c] for c in schema.fieldNames()) for r in rows], schema)


def test_fields_by_type(spark, tmp_path):
    runs = [
        ("a", 200, '{"total": 1, "dag_runs": [{"id": 1, "Id": "x", " id": null, "conf": {"id": true}}, 5, "{\\"text\\": 1}", null, [{"q": 1}]]}'),
        ("a", 200, '{"dag_runs": [{"id": 2.5, "id": "last counts"}, {"id": 3}]}'),
        ("b", 200, '{"dag_runs": [{"id": 1e3, "conf": [1]}, {}]}'),
        ("b", 500, '{"dag_runs": [{"failed": 1}]}'), ("b", 200, '{"dag_runs": [{"cut": 1}'), ("b", 200, None), ("b", 200, '{"dag_runs": []}'),
    ]
    tasks = [("c", 200, '[{"up": false}]'), ("c", 200, ' {"task_instances": [{"up": true}, {"up": true}]}')]
    fetches(spark, "run_payloads", runs).write.parquet(f"{tmp_path}/run_payloads.parquet")
    fetches(spark, "task_payloads", tasks).write.parquet(f"{tmp_path}/task_payloads.parquet")
    got = {tuple(r)[:5]: ((r.first_fetched - DAY).seconds // 3600, (r.last_fetched - DAY).seconds // 3600)
           for r in batch.payload_fields(spark, str(tmp_path)).collect()}
    assert got == {
        ("run", "id", "number", 3, 2): (0, 2), ("run", "id", "string", 1, 1): (1, 1), ("run", "Id", "string", 1, 1): (0, 0),
        ("run", " id", "null", 1, 1): (0, 0), ("run", "conf", "object", 1, 1): (0, 0), ("run", "conf", "array", 1, 1): (2, 2),
        ("task", "up", "boolean", 3, 1): (0, 1),
    }
