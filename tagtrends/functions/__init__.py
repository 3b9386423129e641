"""Column expressions shared by every job: time parsing, tag lists and popularity columns."""

from tagtrends.functions.dates import parse_day, parse_time, parse_utc_timestamp, year_quarter
from tagtrends.functions.tags import parse_tags
from tagtrends.functions.columns import (
    DAY_COUNT_COLUMNS,
    INTERVAL_COUNT_COLUMNS,
    SHARE_COLUMNS,
    TOTAL_COLUMNS,
    day_count_column,
    interval_count_column,
    level_values,
    share_column,
    total_column,
)

__all__ = [
    "parse_day",
    "parse_time",
    "parse_utc_timestamp",
    "year_quarter",
    "parse_tags",
    "DAY_COUNT_COLUMNS",
    "INTERVAL_COUNT_COLUMNS",
    "TOTAL_COLUMNS",
    "SHARE_COLUMNS",
    "day_count_column",
    "interval_count_column",
    "total_column",
    "share_column",
    "level_values",
]
