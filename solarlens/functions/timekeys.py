"""Time keys and calendar helpers as Column functions.

Text keys used across the tables: ``dt`` is ``yyyy-MM-dd HH:mm``, ``dh`` is
``yyyy-MM-dd HH``, ``d`` a date ``yyyy-MM-dd`` and ``t`` a time ``HH:mm``.  Every
function returns null for null input.  Timestamps are ``timestamp_ntz`` wall times
and all parsing goes through ``try_make_timestamp_ntz`` or ``date_format`` on
``timestamp_ntz``, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DH = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2})$"
_DT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})$"


def _int(text: Column) -> Column:
    return text.try_cast("int")


def ntz_literal(when) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime`` (or ``date``), free of any zone."""
    parts = [when.year, when.month, when.day, getattr(when, "hour", 0), getattr(when, "minute", 0),
             getattr(when, "second", 0)]
    return F.make_timestamp_ntz(*[F.lit(p) for p in parts])


# -- parsing --------------------------------------------------------------------------------


def parse_datehour(dh: Column) -> Column:
    """``yyyy-MM-dd HH`` to a timestamp at that hour; anything else (hour 24 included) is null."""
    return F.try_make_timestamp_ntz(
        _int(F.regexp_extract(dh, _DH, 1)), _int(F.regexp_extract(dh, _DH, 2)),
        _int(F.regexp_extract(dh, _DH, 3)), _int(F.regexp_extract(dh, _DH, 4)),
        F.lit(0), F.lit(0),
    )


def parse_minute(dt: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` to a timestamp at that minute, else null."""
    p = [_int(F.regexp_extract(dt, _DT, i)) for i in range(1, 6)]
    return F.try_make_timestamp_ntz(p[0], p[1], p[2], p[3], p[4], F.lit(0))


def _day_plus_hours(year: Column, month: Column, day: Column, hour: Column, minute: Column) -> Column:
    """Midnight of the date plus ``hour`` hours and ``minute`` minutes; hour 24 rolls over."""
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    ok = hour.between(0, 24) & minute.between(0, 59)
    return F.when(ok, midnight + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0)))


def datehour_hour24(dt: Column, with_minutes: bool = True) -> Column:
    """``yyyy-MM-dd HH:mm`` with hours 00-24 to a timestamp at the hour.

    Hour 24 is midnight of the next day, so ``2019-12-31 24:00`` gives
    ``2020-01-01 00:00``; minutes are dropped.  Unparseable text gives null.
    """
    pattern = _DT if with_minutes else _DH
    parts = [_int(F.regexp_extract(dt, pattern, i)) for i in range(1, 5)]
    return _day_plus_hours(parts[0], parts[1], parts[2], parts[3], F.lit(0))


def compact_hour24(stamp: Column) -> Column:
    """Compact ``yyyyMMddHH`` text or integer with hours 01-24 to a timestamp; 24 rolls over."""
    text = stamp.cast("string")
    pattern = r"^(\d{4})(\d{2})(\d{2})(\d{2})$"
    parts = [_int(F.regexp_extract(text, pattern, i)) for i in range(1, 5)]
    return _day_plus_hours(parts[0], parts[1], parts[2], parts[3], F.lit(0))


def compact_minute(stamp: Column) -> Column:
    """Compact ``yyyyMMddHHmm`` text to a timestamp, else null."""
    pattern = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})$"
    p = [_int(F.regexp_extract(stamp, pattern, i)) for i in range(1, 6)]
    return F.try_make_timestamp_ntz(p[0], p[1], p[2], p[3], p[4], F.lit(0))


def parse_date(d: Column) -> Column:
    """``yyyy-MM-dd`` text to a date, else null."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})$"
    ts = F.try_make_timestamp_ntz(
        _int(F.regexp_extract(d, pattern, 1)), _int(F.regexp_extract(d, pattern, 2)),
        _int(F.regexp_extract(d, pattern, 3)), F.lit(0), F.lit(0), F.lit(0),
    )
    return F.to_date(ts)


# -- formatting -----------------------------------------------------------------------------


def minute_text(ts: Column) -> Column:
    """Timestamp to ``yyyy-MM-dd HH:mm``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm")


def utc_to_kst_text(ts: Column) -> Column:
    """A UTC wall time shifted by exactly nine hours, as ``yyyy-MM-dd HH:mm``.

    The input is read as a wall time without zone, so neither daylight saving nor the
    session zone plays a part.
    """
    return minute_text(ts.cast("timestamp_ntz") + F.expr("INTERVAL 9 HOURS"))


def date_and_time_to_dh(d: Column, t: Column) -> Column:
    """``d`` and ``t`` to ``yyyy-MM-dd HH``."""
    return F.concat(d, F.lit(" "), F.substring_index(t, ":", 1))


def date_and_time_to_dt(d: Column, t: Column) -> Column:
    """``d`` and ``t`` to ``yyyy-MM-dd HH:mm``."""
    return F.concat(d, F.lit(" "), t)


def drop_last3(text: Column) -> Column:
    """Text without its last three characters: seconds of a stamp, day of a date."""
    return F.left(text, F.length(text) - 3)


def date_part(dt: Column) -> Column:
    """The date half of ``yyyy-MM-dd HH:mm``."""
    return F.split_part(dt, F.lit(" "), F.lit(1))


def time_part(dt: Column) -> Column:
    """The time half of ``yyyy-MM-dd HH:mm``."""
    return F.split_part(dt, F.lit(" "), F.lit(2))


def year_of(d: Column) -> Column:
    return _int(F.split_part(d, F.lit("-"), F.lit(1)))


def month_of(d: Column) -> Column:
    return _int(F.split_part(d, F.lit("-"), F.lit(2)))


def day_of(d: Column) -> Column:
    return _int(F.split_part(F.split_part(d, F.lit(" "), F.lit(1)), F.lit("-"), F.lit(3)))


def month_text(d: Column) -> Column:
    """The zero-padded month of a date text, as text."""
    return F.split_part(d, F.lit("-"), F.lit(2))


def hour_of_time(t: Column) -> Column:
    return _int(F.split_part(t, F.lit(":"), F.lit(1)))


def minute_of_time(t: Column) -> Column:
    return _int(F.split_part(t, F.lit(":"), F.lit(2)))


def hour_of_dt(dt: Column) -> Column:
    """Hour of ``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd HH`` as an int."""
    return hour_of_time(time_part(dt))


def floor_minutes(t: Column, step: int) -> Column:
    """``HH:mm`` with the minute floored to a multiple of ``step`` (30 or 10)."""
    minute = minute_of_time(t)
    floored = F.floor(minute / step) * step
    return F.when(
        minute.isNotNull(),
        F.concat(F.split_part(t, F.lit(":"), F.lit(1)), F.lit(":"), F.lpad(floored.cast("string"), 2, "0")),
    )


def season(month: Column) -> Column:
    """Season index of a month number: Mar-May 0, Jun-Aug 1, Sep-Nov 2, other months up to 12 are 3.

    Months above 12 give -1; a null month gives null.
    """
    return (
        F.when(month.isNull(), F.lit(None).cast("int"))
        .when(month.between(3, 5), F.lit(0))
        .when(month.between(6, 8), F.lit(1))
        .when(month.between(9, 11), F.lit(2))
        .when(month <= 12, F.lit(3))
        .otherwise(F.lit(-1))
    )


def compact_to_date_and_time(stamp: Column) -> tuple[Column, Column]:
    """``yyyyMMddHHmm`` to (``yyyy-MM-dd``, ``HH:mm``) texts; null when it is not a valid stamp."""
    ts = compact_minute(stamp)
    return F.date_format(ts, "yyyy-MM-dd"), F.date_format(ts, "HH:mm")


def compact_to_dh(stamp: Column) -> Column:
    """``yyyyMMddHH`` to ``yyyy-MM-dd HH`` text, keeping the hour as written (24 stays 24)."""
    pattern = r"^(\d{4})(\d{2})(\d{2})(\d{2})$"
    return F.when(
        stamp.rlike(pattern),
        F.concat_ws(
            "",
            F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-"),
            F.substring(stamp, 7, 2), F.lit(" "), F.substring(stamp, 9, 2),
        ),
    )


def korean_clock(text: Column) -> Column:
    """Clock text such as ``07시 29분`` to ``07:29``; null without two digit groups."""
    pattern = r"(\d+)\D+(\d+)"
    h = F.regexp_extract(text, pattern, 1)
    m = F.regexp_extract(text, pattern, 2)
    return F.when(text.rlike(pattern), F.concat(h, F.lit(":"), m))


def hour_floor(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to the hour, independent of the session zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def minute_floor(ts: Column, step: int = 1) -> Column:
    """A ``timestamp_ntz`` truncated to a multiple of ``step`` minutes."""
    minute = F.floor(F.minute(ts) / step) * step
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute.cast("int"), F.lit(0))


def latest_issue(ts: Column) -> Column:
    """The latest three-hourly forecast issue for a fetch time.

    Issues are at 02, 05, ..., 23 hours and 30 minutes.  The hour is floored to that
    grid (before 02:00 it is 23:30 of the previous day) and the minute set to 30 with
    seconds zeroed, so a fetch from 02:00 to 02:29 gives 02:30, later than the fetch.
    """
    hour_start = hour_floor(ts)
    back = F.pmod(F.hour(ts) + 1, F.lit(3))
    return hour_start - F.make_dt_interval(F.lit(0), back, F.lit(0), F.lit(0)) + F.expr("INTERVAL 30 MINUTES")
