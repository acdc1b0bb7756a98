"""Column expressions for elapsed time, calendar parts and timestamp text.

All take and return Columns, stay inside whole-stage code generation, and do
not depend on the session time zone: timestamps are wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0
# Julian day number of 1970-01-01 00:00:00 UTC.
UNIX_EPOCH_JULIAN_DAY = 2440587.5



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp.

    Built from the calendar fields, so it never passes through the session
    time zone (``timestamp_diff`` on NTZ values does, and would shift
    differences across a daylight-saving change in a non-UTC session).
    """
    t = _col(ts)
    day_us = F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
    hm_us = (F.hour(t).cast("bigint") * 60 + F.minute(t)) * F.lit(60_000_000)
    s_us = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint")
    return day_us + hm_us + s_us


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Signed fractional hours from ``start`` to ``end``, exact to the microsecond."""
    return elapsed_micros(start, end) / F.lit(MICROS_PER_HOUR)


def round_half_even(x: Column | str) -> Column:
    """Nearest integer, ties to the even neighbour (banker's rounding)."""
    return F.bround(_col(x), 0)


def round_half_away(x: Column | str) -> Column:
    """Nearest integer, ties away from zero (SQL ``ROUND``)."""
    return F.round(_col(x), 0)


ROUNDING = {"half_even": round_half_even, "half_away": round_half_away}


def rounded_hours(x: Column | str, rounding: str = "half_even") -> Column:
    """Hours rounded to an integer with the chosen tie rule, as INT."""
    return ROUNDING[rounding](x).cast("int")


def julian_day(ts: Column | str) -> Column:
    """Fractional Julian day of a wall-clock timestamp read as UTC."""
    return wall_clock_micros(ts) / F.lit(MICROS_PER_DAY) + F.lit(UNIX_EPOCH_JULIAN_DAY)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp read as UTC (floored)."""
    us = wall_clock_micros(ts)
    return ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def time_of_day(ts: Column | str) -> Column:
    """Hour plus minute / 60; seconds are ignored (11:00:59 gives 11.0)."""
    t = _col(ts)
    return F.hour(t).cast("double") + F.minute(t) / F.lit(60.0)


def day_name(ts: Column | str) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_col(ts), "EEEE")


def day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(_col(ts))


def iso_week_start(ts: Column | str) -> Column:
    """The Monday that starts the ISO 8601 week of a timestamp or date, as DATE."""
    d = F.to_date(_col(ts))
    # dayofweek is 1 for Sunday ... 7 for Saturday; days back to Monday.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def iso_week_year(ts: Column | str) -> Column:
    """The ISO 8601 week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(iso_week_start(ts), 3))


def iso_week_number(ts: Column | str) -> Column:
    """The ISO 8601 week number, 1 to 53."""
    return F.weekofyear(F.to_date(_col(ts)))


# ISO 8601 local date-time with an optional 'Z' or +HH:MM / -HH:MM offset.
ISO_LOCAL_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?\z"


def parse_written_local_time(text: Column | str) -> Column:
    """The local date and time as written in an ISO 8601 value, offset ignored.

    NULL when the text is NULL, does not have the shape
    ``YYYY-MM-DDTHH:MM:SS[Z|+HH:MM|-HH:MM]`` or names an impossible date.
    """
    s = _col(text)
    local = F.regexp_replace(F.substring(s, 1, 19), "T", " ")
    return F.when(s.rlike(ISO_LOCAL_WITH_OFFSET), local.try_cast("timestamp_ntz"))


# ISO 8601 instant: date, time, optional fraction, optional 'Z' or offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def instant_as_utc_local(text: Column | str) -> Column:
    """An ISO 8601 instant (e.g. ``2024-03-18T20:20:53Z``) as UTC wall clock.

    The written local time is shifted back by its offset; a value without an
    offset is taken as already UTC. NULL when the text has another shape.
    """
    s = _col(text)
    fraction = F.regexp_extract(s, r"^[^.]*(\.\d{1,6})", 1)
    local = F.concat(F.regexp_replace(F.substring(s, 1, 19), "T", " "), fraction).try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(s, r"([+-])\d{2}:\d{2}$", 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.coalesce(F.regexp_extract(s, r"[+-](\d{2}):\d{2}$", 1).try_cast("int"), F.lit(0))
    minutes = F.coalesce(F.regexp_extract(s, r"[+-]\d{2}:(\d{2})$", 1).try_cast("int"), F.lit(0))
    offset_minutes = sign * (hours * 60 + minutes)
    return F.when(s.rlike(ISO_INSTANT), F.timestamp_add("MINUTE", -offset_minutes, local))
