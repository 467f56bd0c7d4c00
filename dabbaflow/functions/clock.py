"""Clock times of day stored as text.

Order and hand-over times arrive as `HH:MM:SS` text with no date.  A value
counts as a time when, after trimming white space, it reads H:MM:SS or
HH:MM:SS with hour 0-23 and minute and second 0-59; anything else (empty,
'N/A', '24:00:00', '7:5', '12.30.00', '00:00') is treated as unknown.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two hour digits, then two-digit minutes and seconds below 60.
CLOCK_PATTERN = r"^\s*([0-9]{1,2}:[0-5][0-9]:[0-5][0-9])\s*$"

SECONDS_PER_DAY = 86400


def clock_text(text: Column) -> Column:
    """Normalised zero-padded 'HH:MM:SS', or NULL when the text is no time."""
    core = F.regexp_extract(text, CLOCK_PATTERN, 1)
    hour = F.substring_index(core, ":", 1).try_cast("int")
    return F.when((core != F.lit("")) & (hour <= 23), F.lpad(core, 8, "0"))


def _seconds_of(norm: Column) -> Column:
    return (F.substring(norm, 1, 2).cast("int") * 3600
            + F.substring(norm, 4, 2).cast("int") * 60
            + F.substring(norm, 7, 2).cast("int"))


def clock_seconds(text: Column) -> Column:
    """Seconds since midnight (0-86399) of a clock text, NULL if it is no time."""
    return _seconds_of(clock_text(text))


def clock_hour(text: Column) -> Column:
    return F.substring(clock_text(text), 1, 2).cast("int")


def clock_flag(text: Column) -> Column:
    """'ok' for a readable time, 'missing' for NULL, 'malformed' otherwise."""
    return (F.when(text.isNull(), F.lit("missing"))
            .when(clock_text(text).isNull(), F.lit("malformed"))
            .otherwise(F.lit("ok")))


def elapsed_seconds(start_seconds: Column, end_seconds: Column) -> Column:
    """Seconds from start to end on a 24-hour clock.

    An end earlier on the clock than the start means the next day; equal
    times give 0.  NULL when either side is unknown.
    """
    return F.pmod(end_seconds - start_seconds, F.lit(SECONDS_PER_DAY))


def slot_start(hour: Column) -> Column:
    """Start hour of the two-hour slot holding `hour` (0, 2, ..., 22)."""
    return hour - hour % 2


def slot_label(hour: Column) -> Column:
    """'HH:00 - HH:00' label of the two-hour slot, '22:00 - 00:00' last; NULL stays NULL."""
    start = slot_start(hour)
    return F.when(hour.isNotNull(),
                  F.format_string("%02d:00 - %02d:00", start, (start + 2) % 24))
