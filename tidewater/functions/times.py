"""Timestamp parsing for the three line formats.

Each parser first checks the text's shape with a regular expression, then lets
Spark's own calendar logic reject impossible dates; the session time zone must
be UTC (see ``tidewater.session``), and zone-less text is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 as landed transaction files write it: a date, then optionally 'T' or
# one space and HH:mm, optional :ss and fraction, then optionally Z or +HH:mm.
_ISO = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

# Tick time: year-month-day hour:minute:second, numbers with or without
# leading zeros, one space, nothing else.
_TICK = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"

# Card event time: padded yyyy-MM-dd HH:mm:ss, 'T' allowed for the space.
_CARD = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


def iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 date-time text to a UTC timestamp, null when malformed.

    The text is rebuilt in a canonical form (seconds and zone filled in,
    fraction cut to microseconds) before the cast, so Spark never sees the
    clock-only, compact or year-only forms its cast would otherwise accept.
    """
    date = F.regexp_extract(text, _ISO, 1)
    clock = F.regexp_extract(text, _ISO, 2)
    seconds = F.regexp_extract(text, _ISO, 3)
    fraction = F.regexp_extract(text, _ISO, 4)
    zone = F.regexp_extract(text, _ISO, 5)
    canonical = F.concat(
        date,
        F.lit("T"),
        F.when(clock == "", F.lit("00:00")).otherwise(clock),
        F.lit(":"),
        F.when(seconds == "", F.lit("00")).otherwise(seconds),
        F.when(fraction == "", F.lit("")).otherwise(F.concat(F.lit("."), F.substring(fraction, 1, 6))),
        F.when(zone.isin("", "Z"), F.lit("Z")).otherwise(zone),
    )
    # Text of the usual shapes casts directly; the rebuilt form covers the
    # rest (a zone after a bare date, fractions longer than microseconds).
    return F.when(text.rlike(_ISO), F.coalesce(text.try_cast("timestamp"), canonical.try_cast("timestamp")))


def tick_timestamp(text: Column) -> Column:
    """Parse 'y-M-d H:m:s' tick time (unpadded fields allowed) as UTC."""
    return F.when(text.rlike(_TICK), F.try_to_timestamp(text, F.lit("yyyy-M-d H:m:s")))


def card_timestamp(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' card time ('T' allowed) as UTC."""
    return F.when(
        text.rlike(_CARD),
        F.try_to_timestamp(F.translate(text, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def window_start(ts: Column, length_seconds: int) -> Column:
    """Start of the epoch-aligned, half-open window of the given length."""
    micros = F.unix_micros(ts)
    size = F.lit(length_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def window_end(start: Column, length_seconds: int) -> Column:
    """End (exclusive) of a window starting at ``start``."""
    return F.timestamp_micros(F.unix_micros(start) + F.lit(length_seconds * 1_000_000))
