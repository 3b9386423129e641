"""Relative popularity: each dictionary tag's share of a site's activity per fixed time window.

The chain is daily counts per (site, day, tag) with a day rule, window sums per (site, window,
dictionary tag), level totals per window and shares. Every step is keyed by ``community``, so one
job serves one site or the whole network; the single-site entry points filter the site at the scan.

Day rules:

* ``all_kinds`` keeps a (day, tag) only when all six kinds occurred for it that day.
* ``any_kind`` keeps every (day, tag) with any activity, absent kinds counting 0.

Counts are aggregated before any grid is built: the dense grid (days or windows times dictionary
tags) is generated per dictionary row with ``explode(sequence(...))`` and left-joined to the
aggregated counts, so its size depends on the dictionary and the date range, never on activity.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends import KINDS, LEVELS
from tagtrends.functions import (
    DAY_COUNT_COLUMNS,
    INTERVAL_COUNT_COLUMNS,
    SHARE_COLUMNS,
    TOTAL_COLUMNS,
    day_count_column,
    level_values,
)
from tagtrends.operators.activity import tagged_day_counts
from tagtrends.operators.posts import current_post_tags
from tagtrends.operators.windows import Interval, parse_date, parse_interval, range_days, range_window_indexes

DAY_RULES = ("all_kinds", "any_kind")


def dictionary(tags: DataFrame) -> DataFrame:
    """(community, tag): the distinct tag names of each site's dictionary."""
    return tags.select("community", F.col("tag_name").alias("tag")).where(F.col("tag").isNotNull()).distinct()


def daily_counts_from_tagged(tagged: DataFrame, day_rule: str = "all_kinds") -> DataFrame:
    """(community, creation_date, tag, six daily counts) from per-post activity counts with tags.

    The explode happens after the lookup join and before a single aggregation, whose map-side
    combine absorbs hot tags.
    """
    if day_rule not in DAY_RULES:
        raise ValueError(f"unknown day rule {day_rule!r}; expected one of {DAY_RULES}")
    exploded = tagged.select("community", "creation_date", "kind", "n", F.explode("tags").alias("tag"))
    sums = [
        F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(day_count_column(k))
        for k in KINDS
    ]
    daily = exploded.groupBy("community", "creation_date", "tag").agg(*sums)
    if day_rule == "all_kinds":
        every = F.lit(True)
        for c in DAY_COUNT_COLUMNS:
            every = every & (F.col(c) > 0)
        daily = daily.where(every)
    return daily


def daily_kind_counts(
    dump, day_rule: str = "all_kinds", start: date | None = None, end: date | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Per (community, creation_date, tag) the six activity counts, under a day rule.

    ``dump`` provides posts, comments, votes, post_history and post_links. Optional ``start`` and
    ``end`` restrict activity days; the tag lookup itself is never date-filtered, so older posts
    still lend their tags. ``days`` (community, creation_date) further restricts activity to the
    listed days, before the lookup join (used to recompute only part of a result).
    """
    lookup = current_post_tags(dump.posts)
    tagged = tagged_day_counts(lookup, dump.comments, dump.votes, dump.post_history, dump.post_links, start, end,
                               days)
    return daily_counts_from_tagged(tagged, day_rule)


def day_tag_grid(dict_tags: DataFrame, start: date, end: date) -> DataFrame:
    """(community, tag, creation_date): every day of [start, end] for every dictionary tag.

    Generated per dictionary row with ``explode(sequence(...))``: its size is the dictionary
    times the days of the range, whatever the activity.
    """
    return dict_tags.select("community", "tag", F.explode(range_days(start, end)).alias("creation_date"))


def dense_daily_counts(daily: DataFrame, dict_tags: DataFrame, start: date, end: date) -> DataFrame:
    """Daily counts on the full grid of [start, end] days times dictionary tags; gaps stay null."""
    grid = day_tag_grid(dict_tags, start, end)
    in_range = daily.where(F.col("creation_date").between(F.lit(start), F.lit(end)))
    return grid.join(in_range, ["community", "creation_date", "tag"], "left").select(
        "community", "creation_date", "tag", *DAY_COUNT_COLUMNS
    )


def interval_tag_counts(
    daily: DataFrame, dict_tags: DataFrame, interval: Interval, start: date, end: date,
    windows: DataFrame | None = None,
) -> DataFrame:
    """(community, window, start, end, tag, six counts): window sums of in-range daily counts.

    One row per (window holding a day of [start, end], dictionary tag); a count is null when the
    tag has no counted day in the window. ``window`` is the window's index from the epoch, the
    key that stays unique even when windows shorter than a day share a start day. ``windows``
    (community, window) limits the rows to those windows.
    """
    in_range = daily.where(F.col("creation_date").between(F.lit(start), F.lit(end))).withColumn(
        "window", interval.window_index(F.col("creation_date"))
    )
    sums = [F.sum(d).alias(c) for d, c in zip(DAY_COUNT_COLUMNS, INTERVAL_COUNT_COLUMNS)]
    per_window = in_range.groupBy("community", "window", "tag").agg(*sums)
    grid = dict_tags.select("community", "tag", F.explode(range_window_indexes(interval, start, end)).alias("window"))
    if windows is not None:
        grid = grid.join(windows.select("community", "window"), ["community", "window"], "left_semi")
    return (
        grid.join(per_window, ["community", "window", "tag"], "left")
        .withColumns({"start": interval.window_start_day(F.col("window")), "end": interval.window_end_day(F.col("window"))})
        .select("community", "window", "start", "end", "tag", *INTERVAL_COUNT_COLUMNS)
    )


def interval_totals(counts: DataFrame) -> DataFrame:
    """(community, window, start, end, six level totals) over all dictionary tags of each window."""
    levels = level_values(INTERVAL_COUNT_COLUMNS)
    return counts.groupBy("community", "window", "start", "end").agg(
        *[F.sum(v).alias(t) for v, t in zip(levels, TOTAL_COLUMNS)]
    )


def with_totals_and_shares(counts: DataFrame) -> DataFrame:
    """Attach each window's level totals and every tag's level shares to interval counts.

    Totals are a windowed sum partitioned by (community, window): no self-join, and the
    partition size is bounded by the dictionary, not by activity.
    """
    levels = level_values(INTERVAL_COUNT_COLUMNS)
    by_window = Window.partitionBy("community", "window")
    with_levels = counts.withColumns({f"_lv_{lv}": v for lv, v in zip(LEVELS, levels)})
    totals = {t: F.sum(f"_lv_{lv}").over(by_window) for lv, t in zip(LEVELS, TOTAL_COLUMNS)}
    shares = {s: F.try_divide(F.col(f"_lv_{lv}"), F.col(t)) for lv, t, s in zip(LEVELS, TOTAL_COLUMNS, SHARE_COLUMNS)}
    return (
        with_levels.withColumns(totals)
        .withColumns(shares)
        .select("community", "window", "tag", "start", "end", *INTERVAL_COUNT_COLUMNS, *TOTAL_COLUMNS, *SHARE_COLUMNS)
    )


RESULT_COLUMNS = ["tag", "start", "end", *INTERVAL_COUNT_COLUMNS, *TOTAL_COLUMNS, *SHARE_COLUMNS]
"""Columns of the popularity result, in order."""


def network_relative_popularity(
    dump,
    start: str | date,
    end: str | date,
    interval: str | Interval,
    day_rule: str = "all_kinds",
    whole_days_only: bool = True,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Relative popularity of every site of ``dump`` in one job: (community, window, RESULT_COLUMNS).

    Sites never mix: every join and grouping carries ``community``. All sites share the windows.
    ``windows`` (community, window) restricts the work and the rows to those windows; their rows
    equal those of a full run, since a window's totals and shares depend on its own days only.
    """
    start_d, end_d = parse_date(start), parse_date(end)
    iv = interval if isinstance(interval, Interval) else parse_interval(interval, whole_days_only)
    days = None
    if windows is not None:
        days = windows.select("community", F.explode(
            F.filter(
                F.sequence(iv.window_start_day(F.col("window")), F.date_sub(iv.window_end_day(F.col("window")), 1)),
                lambda d: d.between(F.lit(start_d), F.lit(end_d)),
            )
        ).alias("creation_date"))
    daily = daily_kind_counts(dump, day_rule, start_d, end_d, days)
    counts = interval_tag_counts(daily, dictionary(dump.tags), iv, start_d, end_d, windows)
    return with_totals_and_shares(counts).select("community", "window", *RESULT_COLUMNS)


def relative_popularity(
    dump,
    site: str,
    start: str | date,
    end: str | date,
    interval: str | Interval,
    day_rule: str = "all_kinds",
    whole_days_only: bool = True,
) -> DataFrame:
    """Relative popularity of one site: RESULT_COLUMNS, one row per (window, dictionary tag)."""
    result = network_relative_popularity(dump.for_site(site), start, end, interval, day_rule, whole_days_only)
    return result.select(*RESULT_COLUMNS)
