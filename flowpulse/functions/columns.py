"""Column expressions: state normalisation, time arithmetic, URLs.

Everything here is a built-in Spark expression so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2026, 4, 12, 12, 0, 0)
DEFAULT_BASE_URL = "https://scheduler.example.test"
DEFAULT_RECIPIENTS = ("oncall@alerts.example.test",)
DEFAULT_ZONE = "Europe/London"

# Task states the scheduler emits, after trimming and lower-casing.
KNOWN_STATES = ("queued", "running", "up_for_retry", "success", "failed", "upstream_failed")

# schedule_interval presets and their length in hours.
SCHEDULE_HOURS = {"@hourly": 1, "@daily": 24, "@weekly": 168}

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value).cast("timestamp_ntz")


def norm_state(c="state") -> Column:
    """State compared after trimming spaces and lower-casing; null stays null."""
    return F.lower(F.trim(col_(c)))


def micros_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def seconds_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(float(US_PER_SECOND))


def minutes_between(start, end) -> Column:
    """Signed, unrounded minutes from ``start`` to ``end``; null if either is null."""
    return micros_between(start, end) / F.lit(float(US_PER_MINUTE))


def hours_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(3600.0 * US_PER_SECOND)


def days_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(86400.0 * US_PER_SECOND)


def whole_minutes(start, end) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    return F.timestamp_diff("MINUTE", col_(start), col_(end))


EPOCH = dt.datetime(1970, 1, 1)


def floor_to_minutes(ts, minutes: int) -> Column:
    """Start of the ``minutes``-long slot holding ``ts``, slots aligned to midnight UTC."""
    epoch = ts_lit(EPOCH)
    n = F.floor(F.timestamp_diff("MINUTE", epoch, col_(ts)) / minutes) * minutes
    return F.timestamp_add("MINUTE", n.cast("long"), epoch)


def utc_to_local(ts, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` (daylight saving applied) of a UTC value."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col_(ts))


def local_to_utc(ts, zone: str = DEFAULT_ZONE) -> Column:
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), col_(ts))


def parse_iso_utc(text) -> Column:
    """ISO-8601 text with an offset as a UTC TIMESTAMP_NTZ.

    ``2026-03-01T10:00:00+01:00`` becomes ``2026-03-01 09:00:00``. Null, empty or unparseable text, and a
    time without a date, give null. Relies on the UTC session zone (see ``session.ensure_utc``).
    """
    t = F.trim(col_(text).cast("string"))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d"), F.try_to_timestamp(t)).cast("timestamp_ntz")


def end_or_now(end_text, end_ts, as_of) -> Column:
    """A null or empty end becomes ``as_of``; other text keeps its parsed value (null if unparseable)."""
    blank = col_(end_text).isNull() | (F.trim(col_(end_text)) == "")
    return F.when(blank, ts_lit(as_of)).otherwise(col_(end_ts))


def event_time() -> Column:
    """When a task change happened: its end, else its start, else its queue time."""
    return F.coalesce(F.col("end_date"), F.col("start_date"), F.col("queued_at"))


def log_url(base_url: str, dag_id="dag_id", task_id="task_id", execution_date="execution_date") -> Column:
    """Link to a task instance's log file in the scheduler web UI.

    Values are form-URL-encoded (UTF-8, space as '+'); the date is written
    as yyyy-MM-dd'T'HH:mm:ss with any fraction dropped.
    """
    when = F.date_format(col_(execution_date), "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(
        F.lit(base_url.rstrip("/") + "/log?dag_id="), F.url_encode(col_(dag_id)),
        F.lit("&task_id="), F.url_encode(col_(task_id)),
        F.lit("&execution_date="), F.url_encode(when),
        F.lit("&format=file"),
    )


def recipients_lit(recipients) -> Column:
    return F.array(*[F.lit(r) for r in recipients]).cast("array<string>")


def schedule_hours(c="schedule_interval") -> Column:
    """Hours per scheduled interval for the preset names; null otherwise."""
    expr = None
    for name, hours in SCHEDULE_HOURS.items():
        expr = (F.when(col_(c) == name, F.lit(hours)) if expr is None
                else expr.when(col_(c) == name, F.lit(hours)))
    return expr
