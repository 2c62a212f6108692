"""Time-zone and bucketing expressions that do not depend on the session zone.

Instants are ``TIMESTAMP`` columns; wall-clock times are ``TIMESTAMP_NTZ``.
Conversions go through ``convert_timezone`` on NTZ values and microsecond
arithmetic, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Kyiv"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accepted wall-clock text: date, a space or T, time, optional fraction.
WALL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_wall_time(text: Column) -> Column:
    """Text to ``TIMESTAMP_NTZ``: trimmed ``YYYY-MM-DD[ T]HH:MM:SS[.f]`` naming a real
    date and time, else NULL (never an error, also under ANSI mode)."""
    t = F.trim(text)
    return F.when(
        t.rlike(WALL_TIME_PATTERN),
        F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"),
    )


def utc_wall(ts: Column) -> Column:
    """The UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def wall_to_instant(wall: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Instant denoted by a wall-clock time in ``zone``.

    A repeated wall time (clocks turned back) takes the earlier instant; a
    skipped one is moved forward. :func:`is_skipped_wall_time` finds the latter.
    """
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), utc))


def instant_to_wall(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an instant, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall(ts))


def is_skipped_wall_time(wall: Column, zone: str = DEFAULT_ZONE) -> Column:
    """True when the wall time does not exist in ``zone`` (spring-forward gap)."""
    return instant_to_wall(wall_to_instant(wall, zone), zone) != wall


def is_repeated_wall_time(wall: Column, zone: str = DEFAULT_ZONE) -> Column:
    """True when the wall time occurs twice in ``zone`` (clocks turned back).

    The later reading is the earlier instant shifted by the fall in UTC offset
    over the next few hours; it is repeated when it shows the same wall time.
    """
    first = wall_to_instant(wall, zone)
    later = F.timestamp_micros(F.unix_micros(first) + 3 * MICROS_PER_HOUR)
    offset_now = F.timestamp_diff("MICROSECOND", utc_wall(first), instant_to_wall(first, zone))
    offset_later = F.timestamp_diff("MICROSECOND", utc_wall(later), instant_to_wall(later, zone))
    shift = offset_now - offset_later
    second = F.timestamp_micros(F.unix_micros(first) + shift)
    return (shift > 0) & (instant_to_wall(second, zone) == wall)


def floor_instant(ts: Column, step_micros: int) -> Column:
    """Start of the fixed-length bucket (aligned to the Unix epoch) holding ``ts``."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_micros)))


def hour_bucket(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``; also a local hour in whole-hour zones."""
    return floor_instant(ts, MICROS_PER_HOUR)


def local_date(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(instant_to_wall(ts, zone))


def local_midnight(date: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Instant of local midnight starting ``date`` in ``zone``."""
    return wall_to_instant(date.cast("timestamp_ntz"), zone)


def hours_in_local_day(date: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Length of a local calendar day in hours (23 or 25 on DST change days)."""
    start = F.unix_micros(local_midnight(date, zone))
    end = F.unix_micros(local_midnight(F.date_add(date, 1), zone))
    return ((end - start) / F.lit(MICROS_PER_HOUR)).cast("int")
