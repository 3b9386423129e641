"""Names and expressions of the popularity columns, generated from the ordered kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtrends import KINDS, LEVELS


def day_count_column(kind: str) -> str:
    """Daily count of one kind for a (day, tag)."""
    return f"{kind}__entries_count_for_day_and_tag"


def interval_count_column(kind: str) -> str:
    """Count of one kind for a (window, tag)."""
    return f"{kind}__entries_count_for_aggregation_interval_and_tag"


def total_column(level: str) -> str:
    """Total of one cumulative level over all tags of a window."""
    return f"{level}__entries_count_for_aggregation_interval"


def share_column(level: str) -> str:
    """A tag's share of one cumulative level in a window."""
    return f"{level}__share"


DAY_COUNT_COLUMNS = [day_count_column(k) for k in KINDS]
INTERVAL_COUNT_COLUMNS = [interval_count_column(k) for k in KINDS]
TOTAL_COLUMNS = [total_column(lv) for lv in LEVELS]
SHARE_COLUMNS = [share_column(lv) for lv in LEVELS]


def level_values(count_columns: list[str]) -> list[Column]:
    """Running sums of the six kind columns in kind order; null as soon as any term is null."""
    values = []
    running: Column | None = None
    for name in count_columns:
        running = F.col(name) if running is None else running + F.col(name)
        values.append(running)
    return values
