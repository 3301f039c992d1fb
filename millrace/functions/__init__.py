"""Column functions: built-in Spark expressions that derive one column from others."""

from millrace.functions.bits import status_bits
from millrace.functions.keys import fingerprint, is_blank, salted_row_key
from millrace.functions.times import (
    AFTER,
    BEFORE,
    WALL_CLOCK,
    WALL_CLOCK_MS,
    elapsed_days,
    epoch_ms_to_wall_clock,
    format_epoch_ms,
    format_epoch_text,
    parse_epoch_ms,
    parse_epoch_ms_or_now,
    parse_epoch_text,
    parse_instant,
    processing_stamp,
    shift_by_hours,
    shift_calendar,
    wall_clock_to_epoch_ms,
)

__all__ = [
    "AFTER", "BEFORE", "WALL_CLOCK", "WALL_CLOCK_MS", "elapsed_days", "epoch_ms_to_wall_clock",
    "fingerprint", "format_epoch_ms", "format_epoch_text", "is_blank", "parse_epoch_ms", "parse_epoch_ms_or_now",
    "parse_epoch_text", "parse_instant", "processing_stamp", "salted_row_key", "shift_by_hours",
    "shift_calendar", "status_bits", "wall_clock_to_epoch_ms",
]
