"""Local-time handling.

Stored times are ``timestamp_ntz`` values holding UTC and epoch seconds.  Local time
is a fixed shift of UTC + 5:30.  Everything here is plain arithmetic on the stored
value, so results never depend on the session time zone.  Window filters shift the
*bounds* rather than the column, so that they reach the Parquet scan as pushed
filters.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_SECONDS = 19_800  # UTC + 5:30
LOCAL_OFFSET = timedelta(seconds=LOCAL_OFFSET_SECONDS)
_EPOCH = datetime(1970, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal (folded to a constant, so it can be pushed down)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def local_midnight_utc(day: date, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> datetime:
    """The UTC instant at which local ``day`` begins."""
    return datetime.combine(day, time()) - timedelta(seconds=offset_seconds)


def local_midnight_epoch(day: date, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> int:
    return int((datetime.combine(day, time()) - _EPOCH).total_seconds()) - offset_seconds


def to_local(ts: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Shift a UTC ``timestamp_ntz`` to local wall-clock time."""
    return F.timestamp_add("SECOND", F.lit(offset_seconds), col(ts))


def local_date(ts: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    return F.to_date(to_local(ts, offset_seconds))


def local_hour(ts: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    return F.hour(to_local(ts, offset_seconds))


def epoch_local_date(epoch_seconds: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local calendar date of an epoch-seconds column."""
    days = F.call_function("div", col(epoch_seconds) + F.lit(offset_seconds), F.lit(86_400))
    return F.date_from_unix_date(days.cast("int"))


def week_start(day: str | Column) -> Column:
    """Monday of the week of a date."""
    return F.trunc(col(day), "week")


def month_start(day: str | Column) -> Column:
    return F.trunc(col(day), "month")


def monday_of(day: date) -> date:
    return day - timedelta(days=day.weekday())


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` read as UTC, from its calendar
    fields: a difference of timestamps would follow the session's daylight saving time."""
    c = col(ts)
    minutes = (F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * F.lit(60_000_000) + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")


def epoch_seconds_rounded(ts: str | Column) -> Column:
    """Epoch seconds rounded half up, as a cast of a timestamp to an integer does."""
    return F.call_function("div", epoch_micros(ts) + F.lit(500_000), F.lit(1_000_000))


def utc_time(text: str | Column) -> Column:
    """An ISO 8601 text with a zone (``Z`` or an offset) as ``timestamp_ntz`` in UTC; NULL for
    any other text, so that no result depends on the session's zone."""
    c = col(text)
    instant = F.when(c.rlike(r"T.*(Z|[+-]\d{2}(:?\d{2})?)$"), c.try_cast("timestamp"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), ntz_literal(_EPOCH))


def truncate_to_second(ts: str | Column) -> Column:
    c = col(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(c), F.lit(1_000_000)), c)


def ts_in_local_days(ts: str | Column, start: date, end: date, closed: bool = False,
                     offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local time of ``ts`` in ``[start 00:00, end 00:00)``, or ``[..]`` when ``closed``."""
    c = col(ts)
    lo = ntz_literal(local_midnight_utc(start, offset_seconds))
    hi = ntz_literal(local_midnight_utc(end, offset_seconds))
    return (c >= lo) & ((c <= hi) if closed else (c < hi))


def ts_from_local_day(ts: str | Column, start: date, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local time of ``ts`` at or after ``start 00:00``."""
    return col(ts) >= ntz_literal(local_midnight_utc(start, offset_seconds))


def epoch_in_local_days(epoch_seconds: str | Column, start: date, end: date,
                        offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local time of an epoch-seconds column in ``[start 00:00, end 00:00)``."""
    c = col(epoch_seconds)
    return (c >= F.lit(local_midnight_epoch(start, offset_seconds))) & (
        c < F.lit(local_midnight_epoch(end, offset_seconds)))


def trailing_days(as_of: date, days: int) -> tuple[date, date]:
    """``[as_of - days, as_of)``: the last ``days`` whole local days before ``as_of``."""
    return as_of - timedelta(days=days), as_of


def previous_weeks(as_of: date, weeks: int) -> tuple[date, date]:
    """The ``weeks`` whole Monday-based weeks before the week of ``as_of``."""
    monday = monday_of(as_of)
    return monday - timedelta(days=7 * weeks), monday
