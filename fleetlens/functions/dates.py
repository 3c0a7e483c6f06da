"""Parsing of free-text hotfix install dates.

Inventory agents report the install date as text in several shapes:
``M/d/yyyy`` (zero padding optional), ``yyyyMMdd`` and, from older systems,
16 hexadecimal digits counting 100-ns ticks since 1601-01-01. Anything that
does not parse becomes NULL; no value raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds between 1601-01-01 and the tick epoch are implied by adding the
# decoded seconds to this origin.
TICK_ORIGIN = "1601-01-01 00:00:00"
TICKS_PER_SECOND = 10_000_000
SECONDS_TO_YEAR_10000 = 265_046_774_400
HEX_TICKS = r"^[0-9a-fA-F]{16}$"
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
YEAR_MONTH_DAY = r"^[0-9]{8}$"


def parse_calendar_date(text: Column) -> Column:
    """``M/d/yyyy`` or ``yyyyMMdd`` to midnight of that day, else NULL.

    The shape is checked first (one or two digit month and day, four digit
    year), so a two-digit year or a five-digit one never parses; invalid
    days such as 2/30 give NULL.
    """
    return F.coalesce(
        F.when(text.rlike(MONTH_DAY_YEAR), F.try_to_date(text, "M/d/yyyy")),
        F.when(text.rlike(YEAR_MONTH_DAY), F.try_to_date(text, "yyyyMMdd")),
    ).cast("timestamp_ntz")


def parse_hex_ticks(text: Column) -> Column:
    """16 hex digits of 100-ns ticks since 1601 to a timestamp, whole seconds.

    The input is screened first so that ``conv`` never sees a value it would
    overflow on; values beyond the year 9999 become NULL.
    """
    screened = F.when(text.rlike(HEX_TICKS), text)
    ticks = F.conv(screened, 16, 10).try_cast("bigint")
    seconds = F.call_function("div", ticks, F.lit(TICKS_PER_SECOND))
    seconds = F.when(seconds < SECONDS_TO_YEAR_10000, seconds)
    return F.timestamp_add("SECOND", seconds, F.lit(TICK_ORIGIN).cast("timestamp_ntz"))


def parse_install_date(text: Column) -> Column:
    """Install date of an ordinary hotfix.

    Trimmed text over 10 characters is read as hex ticks, shorter text as a
    calendar date.
    """
    t = F.trim(text)
    return F.when(F.length(t) > 10, parse_hex_ticks(t)).otherwise(parse_calendar_date(t))


def parse_rollup_install_date(text: Column, imputed: Column) -> Column:
    """Install date of a monthly rollup hotfix.

    Rollup rows that arrive without a date get ``imputed``; others are read
    as calendar dates only, never as ticks.
    """
    t = F.trim(text)
    return F.when(t.isNull() | (t == ""), imputed).otherwise(parse_calendar_date(t))


def micros(time: Column) -> Column:
    """Microseconds from 1970-01-01 to a timestamp without time zone, whatever the session's zone."""
    second = F.extract(F.lit("SECOND"), time) * 1_000_000
    days = F.date_diff(time, F.lit("1970-01-01").cast("date")).cast("long")
    return ((days * 24 + F.hour(time)) * 60 + F.minute(time)) * 60_000_000 + second.cast("long")
