"""Parsing of the dump's time texts.

Dumps write times as ``YYYY-MM-DDTHH:MM:SS.mmm`` in UTC; some rows use a space instead of ``T``,
drop the fraction, or hold junk such as ``N/A`` or impossible calendar dates. A text is a time
only when it has exactly that shape and names a real calendar date and time of day; anything
else becomes null instead of failing the job (ANSI casts would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
"""Shape of a valid time text: date, 'T' or a blank, time, optional fraction of a second."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: Column | str) -> Column:
    """Time text -> ``timestamp_ntz`` (wall clock in UTC), null when the text is not a valid time."""
    t = _col(text)
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def parse_day(text: Column | str) -> Column:
    """Time text -> its UTC calendar day, null when the text is not a valid time."""
    return parse_time(text).cast("date")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Time text -> ``timestamp`` instant, read as UTC whatever the session time zone."""
    t = _col(text)
    return F.when(t.rlike(TIME_TEXT_PATTERN), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def year_quarter(day: Column | str) -> tuple[Column, Column]:
    """Calendar year and quarter of a day column; null when the day is null."""
    d = _col(day)
    return F.year(d), F.quarter(d)
