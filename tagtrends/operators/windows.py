"""Fixed, epoch-aligned time windows and their validation.

A window of length L starts at 1970-01-01 plus a multiple of L and is half-open, [s, s + L).
Week multiples therefore start on Thursdays. Activity is dated by day, so a day belongs to the
window holding its midnight (UTC). Whole-day windows are computed with day arithmetic; windows of
other lengths (e.g. ``36 hours``) with integer microsecond arithmetic, never through a session
time zone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "week": 7 * 86_400_000_000,
    "day": 86_400_000_000,
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
}
_INTERVAL = re.compile(r"^\s*(\d+)\s+(week|day|hour|minute|second)s?\s*$")
_DAY_MICROS = 86_400_000_000


@dataclass(frozen=True)
class Interval:
    """A positive window length, parsed from text such as ``56 days``, ``8 weeks`` or ``36 hours``."""

    text: str
    micros: int

    @property
    def whole_days(self) -> bool:
        return self.micros % _DAY_MICROS == 0

    @property
    def days(self) -> int:
        return self.micros // _DAY_MICROS

    @property
    def label(self) -> str:
        """Path label: the text without blanks, e.g. ``56days``."""
        return re.sub(r"\s+", "", self.text)

    def window_index(self, day: Column) -> Column:
        """Index of the window holding the day's midnight (windows counted from the epoch)."""
        if self.whole_days:
            return F.floor(F.unix_date(day) / F.lit(self.days)).cast("bigint")
        midnight = F.unix_date(day).cast("bigint") * F.lit(_DAY_MICROS)
        return F.floor(midnight / F.lit(self.micros)).cast("bigint")

    def window_start_day(self, index: Column) -> Column:
        """First calendar day of a window (the day holding its start instant)."""
        if self.whole_days:
            return F.date_from_unix_date((index * F.lit(self.days)).cast("int"))
        return F.date_from_unix_date(F.floor(index * F.lit(self.micros) / F.lit(_DAY_MICROS)).cast("int"))

    def window_end_day(self, index: Column) -> Column:
        """Day of the window's exclusive end instant."""
        return self.window_start_day(index + F.lit(1))


def parse_interval(text: str, whole_days_only: bool = True) -> Interval:
    """Validate a window length. Rejects zero, months, missing blanks and unknown units.

    With ``whole_days_only`` the length must be a whole number of days or weeks, as the
    popularity report requires.
    """
    m = _INTERVAL.match(text or "")
    if not m:
        raise ValueError(f"invalid interval {text!r}: expected '<positive number> <days|weeks|hours|...>'")
    n, unit = int(m.group(1)), m.group(2)
    if n <= 0:
        raise ValueError(f"invalid interval {text!r}: must be positive")
    if whole_days_only and unit not in ("day", "week"):
        raise ValueError(f"invalid interval {text!r}: must be a whole number of days or weeks")
    return Interval(text=text.strip(), micros=n * _UNIT_MICROS[unit])


def parse_date(text: str | date) -> date:
    """Validate an ISO ``YYYY-MM-DD`` date parameter."""
    if isinstance(text, date):
        return text
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text or ""):
        raise ValueError(f"invalid date {text!r}: expected YYYY-MM-DD")
    return date.fromisoformat(text)


def range_days(start: date, end: date) -> Column:
    """Array of every day of [start, end]; empty when start is after end."""
    if start > end:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end))


def range_window_indexes(interval: Interval, start: date, end: date) -> Column:
    """Distinct indexes of the windows holding at least one day of [start, end].

    Whole-day windows are contiguous, so this is a plain integer sequence; shorter windows may
    hold no midnight, so their indexes are taken from the days of the range.
    """
    if start > end:
        return F.array().cast("array<bigint>")
    if interval.whole_days:
        first = (start - date(1970, 1, 1)).days // interval.days
        last = (end - date(1970, 1, 1)).days // interval.days
        return F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint"))
    return F.array_distinct(F.transform(range_days(start, end), lambda d: interval.window_index(d)))


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """(creation_date): one row per day of [start, end], both ends included; empty when start > end."""
    return spark.range(1).select(F.explode(range_days(start, end)).alias("creation_date"))
