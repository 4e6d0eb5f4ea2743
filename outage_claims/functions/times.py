"""Ticket time texts: reading, choosing and displaying them.

Ticket times are stored as text ``DD-MON-YY HH24.MI.SS.FFFFFF`` with an
English month abbreviation and a two-digit year.  The *event-time rule* reads
the first 18 characters (``DD-MON-YY HH24.MI.SS``), accepts the month in any
letter case and maps years 50-99 to 1950-1999 and 00-49 to 2000-2049.  A text
that is null, too short, has any other character at any of those 18 positions,
or names a date or time that does not exist reads as null -- never an error,
so one broken feed cannot stop a whole job.

The timestamp is assembled from validated digit fields with
``try_make_timestamp_ntz``: that keeps the rule independent of the session's
locale and datetime parser settings and keeps everything inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as they appear in ticket time texts, with their numbers.
MONTH_NUMBERS = {
    "JAN": 1, "FEB": 2, "MAR": 3, "APR": 4, "MAY": 5, "JUN": 6,
    "JUL": 7, "AUG": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DEC": 12,
}

# Shape of the 18 characters the event-time rule reads, and of a whole text with fraction.
EVENT_TIME_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2} [0-9]{2}\.[0-9]{2}\.[0-9]{2}"
EVENT_TIME_FRAC_SHAPE = EVENT_TIME_SHAPE + r"\.[0-9]{6}\z"

# Two-digit years from this value up belong to the 1900s, below it to the 2000s.
CENTURY_PIVOT = 50



def _month_map() -> Column:
    return F.create_map(*[x for name, num in MONTH_NUMBERS.items() for x in (F.lit(name), F.lit(num))])


def _field(text: Column, pos: int, length: int = 2) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _assemble(text: Column, shape: str, seconds: Column) -> Column:
    yy = _field(text, 8)
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    month = F.try_element_at(_month_map(), F.upper(F.substring(text, 4, 3)))
    ts = F.try_make_timestamp_ntz(
        years=year, months=month, days=_field(text, 1),
        hours=_field(text, 11), mins=_field(text, 14), secs=seconds,
    )
    # make_timestamp rolls second 60 into the next minute; a ticket text never may.
    return F.when(text.rlike(shape) & (_field(text, 17) < 60), ts)


def event_time(text: Column) -> Column:
    """Read a ticket time text by the event-time rule (second precision)."""
    return _assemble(text, EVENT_TIME_SHAPE, _field(text, 17))


def event_time_frac(text: Column) -> Column:
    """Read a whole ticket time text with its six-digit fraction (microseconds).

    The whole text must be exactly ``DD-MON-YY HH24.MI.SS.FFFFFF``; leading or
    trailing characters make it null.
    """
    seconds = F.concat(F.substring(text, 17, 2), F.lit("."), F.substring(text, 20, 6)).try_cast("decimal(8,6)")
    return _assemble(text, EVENT_TIME_FRAC_SHAPE, seconds)


def is_unreadable(text: Column) -> Column:
    """True for a non-null time text that the event-time rule cannot read."""
    return text.isNotNull() & event_time(text).isNull()


# Texts are cut from the wall-clock string of the timestamp_ntz
# (``yyyy-MM-dd HH:mm:ss[.ffffff]``), which involves no time zone; date_format
# would pass the time through the session time zone and shift times that fall
# in a daylight-saving gap.

def _wall_clock(ts: Column) -> Column:
    return ts.cast("timestamp_ntz").cast("string")


def display_text(ts: Column) -> Column:
    """Timestamp as display text ``DD-MM-YY HH24:MI:SS``."""
    s = _wall_clock(ts)
    return F.concat(
        F.substring(s, 9, 2), F.lit("-"), F.substring(s, 6, 2), F.lit("-"), F.substring(s, 3, 2),
        F.lit(" "), F.substring(s, 12, 8),
    )


def iso_minute_text(ts: Column) -> Column:
    """Timestamp as ISO minute text ``YYYY-MM-DDTHH24:MI`` (seconds dropped)."""
    s = _wall_clock(ts)
    return F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 5))


def resolution_text(restored: Column, resolved: Column, closed: Column) -> Column:
    """The resolution time text: restored, else resolved, else closed.

    The choice looks only at nullness, so an empty or unreadable restored text
    does not fall through to the resolved text.
    """
    return F.coalesce(restored, resolved, closed)


def resolved_ts(restored: Column = None, resolved: Column = None, closed: Column = None) -> Column:
    """Resolution time of a tickets row read by the event-time rule."""
    restored = F.col("last_restored") if restored is None else restored
    resolved = F.col("last_resolved") if resolved is None else resolved
    closed = F.col("closed") if closed is None else closed
    return event_time(resolution_text(restored, resolved, closed))


def effective_resolved_text(corrected_text: Column, base_ts: Column) -> Column:
    """Corrected resolution text as stored when set, else the base time as display text."""
    return F.when(corrected_text.isNotNull() & (corrected_text != ""), corrected_text).otherwise(
        display_text(base_ts)
    )


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


# Shape of a display text DD-MM-YY HH24:MI:SS, as stored for corrected resolution times.
DISPLAY_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def display_time_value(text: Column) -> Column:
    """Read a display text ``DD-MM-YY HH24:MI:SS`` back, with the two-digit-year rule."""
    yy = _field(text, 7)
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    ts = F.try_make_timestamp_ntz(
        years=year, months=_field(text, 4), days=_field(text, 1),
        hours=_field(text, 10), mins=_field(text, 13), secs=_field(text, 16),
    )
    return F.when(text.rlike(DISPLAY_SHAPE) & (_field(text, 16) < 60), ts)


# Columns holding the parsed times of a tickets row, added once by
# ``with_parsed_times`` so that texts built from them do not parse again.
CREATED_TS = "_created_ts"
CREATED_US = "_created_us"
RESOLVED_TS = "_resolved_ts"


def with_parsed_times(df):
    """``df`` with the creation time (second and microsecond) and resolution time parsed once."""
    return df.select(
        "*",
        event_time(F.col("created")).alias(CREATED_TS),
        event_time_frac(F.col("created")).alias(CREATED_US),
        resolved_ts().alias(RESOLVED_TS),
    )
