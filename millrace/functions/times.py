"""Event-time conversions between epoch milliseconds, instants and wall-clock text.

All conversions are independent of the session time zone: epoch values are
turned into zone-free wall-clock timestamps (``TIMESTAMP_NTZ``) in the zone
asked for, and text is parsed with its zone attached, so a job gives the same
text on every cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock layout used for event times, alarm periods and the wide table.
WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"
WALL_CLOCK_MS = "yyyy-MM-dd HH:mm:ss.SSS"
MS_PER_DAY = 86_400_000

# Directions accepted by shift_by_hours; the second keeps the spelling stored
# alarm rules use.
AFTER = "after"
BEFORE = "befour"

CALENDAR_UNITS = ("YEAR", "QUARTER", "MONTH", "WEEK", "DAY", "HOUR", "MINUTE", "SECOND")


def _epoch_wall_clock() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_wall_clock(ms: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds -> zone-free wall-clock timestamp in ``zone``."""
    utc = F.timestamp_add("MILLISECOND", ms.cast("long"), _epoch_wall_clock())
    if zone == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def wall_clock_to_epoch_ms(ntz: Column, zone: str = "UTC") -> Column:
    """Zone-free wall-clock timestamp in ``zone`` -> epoch milliseconds."""
    if zone != "UTC":
        ntz = F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz)
    return F.timestamp_diff("MILLISECOND", _epoch_wall_clock(), ntz)


def format_epoch_ms(ms: Column, pattern: str = WALL_CLOCK, zone: str = "UTC") -> Column:
    """Epoch milliseconds -> text; sub-second digits are truncated, not rounded."""
    return F.date_format(epoch_ms_to_wall_clock(ms, zone), pattern)


def format_epoch_text(text: Column, pattern: str = WALL_CLOCK, zone: str = "UTC") -> Column:
    """Epoch milliseconds held as text -> formatted text; NULL, '' and 'null' give ''.

    Text that is not a whole number also gives ''.
    """
    missing = text.isNull() | (text == "") | (text == "null")
    formatted = format_epoch_ms(text.try_cast("long"), pattern, zone)
    return F.when(missing, F.lit("")).otherwise(F.coalesce(formatted, F.lit("")))


def parse_instant(text: Column, pattern: str = WALL_CLOCK, zone: str = "UTC") -> Column:
    """Strictly parse wall-clock text in ``zone`` to an instant (TIMESTAMP).

    The whole text must match: other layouts, trailing text, unpadded fields
    and impossible dates give NULL.
    """
    if zone == "UTC":
        return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
    return F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(pattern + " VV"))


def parse_epoch_ms(text: Column, pattern: str = WALL_CLOCK, zone: str = "UTC") -> Column:
    """Strictly parsed wall-clock text -> epoch milliseconds (NULL if it does not parse)."""
    return F.unix_millis(parse_instant(text, pattern, zone))


def parse_epoch_ms_or_now(text: Column, clock: dt.datetime, pattern: str = WALL_CLOCK, zone: str = "UTC") -> Column:
    """Strictly parsed text -> epoch milliseconds; NULL and '' mean ``clock``, cut to the whole second."""
    now = F.lit(int(clock.timestamp()) * 1000).cast("long")
    return F.when(text.isNull() | (text == ""), now).otherwise(parse_epoch_ms(text, pattern, zone))


def parse_epoch_text(text: Column, pattern: str = WALL_CLOCK, zone: str = "UTC",
                     seconds: bool = False) -> Column:
    """Strictly parsed text -> epoch milliseconds (or seconds) as text; '' when it fails."""
    instant = parse_instant(text, pattern, zone)
    value = F.unix_seconds(instant) if seconds else F.unix_millis(instant)
    return F.coalesce(value.cast("string"), F.lit(""))


def shift_minutes(hours: float) -> int:
    """Whole minutes in ``hours``, truncated toward zero."""
    return int(hours * 60)


def shift_by_hours(ms: Column, hours: float, direction: str) -> Column:
    """Move an epoch-ms time by fractional hours, truncated to whole minutes.

    ``direction`` is ``"after"`` (later) or ``"befour"`` (earlier); any other
    word is an error.
    """
    if direction == AFTER:
        sign = 1
    elif direction == BEFORE:
        sign = -1
    else:
        raise ValueError(f"unknown shift direction {direction!r}; use {AFTER!r} or {BEFORE!r}")
    return ms + F.lit(sign * shift_minutes(hours) * 60_000).cast("long")


def shift_calendar(ms: Column, unit: str, amount: int, zone: str = "UTC") -> Column:
    """Add ``amount`` calendar units to an epoch-ms time in ``zone``.

    Months and years clamp the day to the end of the month and keep the time
    of day. Returns a zone-free wall-clock timestamp.
    """
    unit = unit.upper()
    if unit not in CALENDAR_UNITS:
        raise ValueError(f"unknown calendar unit {unit!r}")
    return F.timestamp_add(unit, F.lit(amount), epoch_ms_to_wall_clock(ms, zone))


def elapsed_days(start_ms: Column, end_ms: Column) -> Column:
    """Whole 24-hour periods from start to end; NULL when start is after end.

    Calendar midnights do not count: 23:00 to 01:00 the next day is 0.
    """
    span = end_ms - start_ms
    return F.when(start_ms <= end_ms, F.floor(span / F.lit(MS_PER_DAY)).cast("int"))


def processing_stamp(clock: dt.datetime | None = None) -> Column:
    """Processing time as whole epoch seconds in text.

    ``clock`` fixes the instant (an aware datetime, or naive meaning UTC);
    without it the query's current time is used, the same for every row.
    """
    if clock is None:
        return F.unix_seconds(F.current_timestamp()).cast("string")
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return F.lit(str(int(clock.timestamp())))
