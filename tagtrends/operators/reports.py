"""Reports over the popularity result: the zero-filled report, tag rankings and chart series.

Positions are computed without a global single-partition sort: a row's position is the number of
rows in earlier groups (from a per-group count table, one row per window) plus its rank inside
its own group (a window partitioned by the group).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends import KINDS, LEVELS
from tagtrends.functions import INTERVAL_COUNT_COLUMNS, SHARE_COLUMNS, TOTAL_COLUMNS
from tagtrends.operators.popularity import RESULT_COLUMNS
from tagtrends.operators.windows import parse_date

REPORT_COLUMNS = ["tag", "start", "end", *INTERVAL_COUNT_COLUMNS, *TOTAL_COLUMNS, *SHARE_COLUMNS]
"""Column order of the written report."""


def zero_fill(result: DataFrame) -> DataFrame:
    """Every null count, total and share becomes 0 (0.0 for shares)."""
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in [*INTERVAL_COUNT_COLUMNS, *TOTAL_COLUMNS]}
    fills.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in SHARE_COLUMNS})
    return result.withColumns(fills)


def number_rows(df: DataFrame, group: str, order: list[Column], keys: list[str] | None = None) -> DataFrame:
    """Add ``position`` from 1 in the order (group, *order) without a single-partition sort.

    ``keys`` are extra leading partition columns (e.g. ``community``) that restart the numbering.
    The per-group offsets table has one row per group (a window of a report, a stored count of a
    ranking); adaptive execution broadcasts it when its measured size is small.
    """
    keys = keys or []
    within = F.row_number().over(Window.partitionBy(*keys, group).orderBy(*order))
    sizes = df.groupBy(*keys, group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        df.withColumn("_within", within)
        .join(offsets, [*keys, group], "inner")
        .withColumn("position", (F.col("_offset") + F.col("_within")).cast("bigint"))
        .drop("_offset", "_within")
    )


def popularity_report(result: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The report as written: zero-filled, fixed column order, ``position`` by start then tag."""
    keys = keys or []
    filled = zero_fill(result.select(*keys, *RESULT_COLUMNS))
    numbered = number_rows(filled, "start", [F.col("tag")], keys)
    return numbered.select(*keys, "position", *REPORT_COLUMNS)


def report_preview(result: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` result rows by (start, tag), numbered; nulls stay null.

    ``orderBy().limit()`` plans as a distributed top-k, so only ``n`` rows per task move.
    """
    first = result.select(*RESULT_COLUMNS).orderBy("start", "tag").limit(n)
    numbered = first.withColumn("position", F.row_number().over(Window.orderBy("start", "tag")).cast("bigint"))
    return numbered.select("position", *REPORT_COLUMNS)


def clip_series(report: DataFrame, first: str | date, last: str | date) -> DataFrame:
    """Report rows whose window starts in [first, last], positions kept."""
    return report.where(F.col("start").between(F.lit(parse_date(first)), F.lit(parse_date(last))))


def tag_ranking(tags: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Dictionary rows ranked by stored ``count`` descending, ties by name; exact copies once."""
    keys = keys or []
    distinct = tags.select(*keys, "id", "tag_name", "count", "excerpt_post_id", "wiki_post_id").distinct()
    # Rows are numbered per stored count (descending) plus offsets of the larger counts, so no
    # single task has to order a whole dictionary.
    descending = F.coalesce(F.try_subtract(F.lit(0).cast("bigint"), F.col("count")), F.lit(2**63 - 1))
    by_count = distinct.withColumn("_desc", descending)
    ranked = number_rows(by_count, "_desc", [F.col("tag_name").asc()], keys)
    return ranked.select(*keys, "position", "id", "tag_name", "count", "excerpt_post_id", "wiki_post_id")


def top_tags(tags: DataFrame, n: int, keys: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of the ranking: (position, tag_name, count). Planned as a per-group limit."""
    keys = keys or []
    ranked = tag_ranking(tags, keys)
    return ranked.where(F.col("position") <= n).select(*keys, "position", "tag_name", "count")


def _count_series_struct() -> Column:
    running: Column | None = None
    items = []
    for k, c in zip(KINDS, INTERVAL_COUNT_COLUMNS):
        running = F.col(c) if running is None else running + F.col(c)
        items.append(F.struct(F.lit(k).alias("kind"), F.col(c).alias("count"), running.alias("cumulative_count")))
    return F.array(*items)


def _share_series_struct() -> Column:
    return F.array(*[F.struct(F.lit(lv).alias("level"), F.col(s).alias("share")) for lv, s in zip(LEVELS, SHARE_COLUMNS)])


def all_count_series(report: DataFrame) -> DataFrame:
    """(tag, start, kind, count, cumulative_count): six count series per tag, long form."""
    return report.select("tag", "start", F.inline(_count_series_struct()))


def all_share_series(report: DataFrame) -> DataFrame:
    """(tag, start, level, share): six share series per tag, long form."""
    return report.select("tag", "start", F.inline(_share_series_struct()))


def tag_count_series(report: DataFrame, tag: DataFrame) -> DataFrame:
    """(start, kind, count, cumulative_count) of the tag(s) in ``tag`` (a one-column frame)."""
    return all_count_series(report.join(tag.select("tag"), "tag", "left_semi")).drop("tag")


def tag_share_series(report: DataFrame, tag: DataFrame) -> DataFrame:
    """(start, level, share) of the tag(s) in ``tag`` (a one-column frame)."""
    return all_share_series(report.join(tag.select("tag"), "tag", "left_semi")).drop("tag")


def _top(top: DataFrame) -> DataFrame:
    # top_tags holds at most n rows, a bound fixed by the caller.
    return F.broadcast(top.select("position", F.col("tag_name").alias("tag")))


def top_count_series(report: DataFrame, top: DataFrame) -> DataFrame:
    """Count series of the ranked tags in ``top`` (output of :func:`top_tags`), with their position."""
    joined = report.drop("position").join(_top(top), "tag", "inner")
    return joined.select("position", "tag", "start", F.inline(_count_series_struct()))


def top_share_series(report: DataFrame, top: DataFrame) -> DataFrame:
    """Share series of the ranked tags in ``top``, with their position."""
    joined = report.drop("position").join(_top(top), "tag", "inner")
    return joined.select("position", "tag", "start", F.inline(_share_series_struct()))


def top_share_comparison(report: DataFrame, top: DataFrame, n: int, first: str | date, last: str | date) -> DataFrame:
    """(level, start, share_1..share_n): the top tags side by side per level and window in [first, last].

    Columns are named by rank, so tag names such as ``.net`` never become column names. A rank
    with no tag (the site has fewer than ``n`` tags) gives null.
    """
    clipped = clip_series(report, first, last).drop("position")
    series = top_share_series(clipped, top)
    windows = clipped.select("start").distinct()
    levels = windows.select("start", F.explode(F.array(*[F.lit(lv) for lv in LEVELS])).alias("level"))
    wide = series.groupBy("level", "start").pivot("position", list(range(1, n + 1))).agg(F.first("share"))
    out = levels.join(wide, ["level", "start"], "left")
    return out.select("level", "start", *[F.col(str(i)).alias(f"share_{i}") for i in range(1, n + 1)])


def tag_share_change(report: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(start, tag, share, previous_share, change): window-over-window change of the all-kinds share."""
    keys = keys or []
    share = F.col(SHARE_COLUMNS[-1])
    by_tag = Window.partitionBy(*keys, "tag").orderBy("start")
    out = report.select(*keys, "start", "tag", share.alias("share")).withColumn(
        "previous_share", F.lag("share").over(by_tag)
    )
    return out.withColumn("change", F.col("share") - F.col("previous_share")).select(
        *keys, "start", "tag", "share", "previous_share", "change"
    )


def rising_tags(change: DataFrame, k: int, keys: list[str] | None = None) -> DataFrame:
    """Per window, the ``k`` tags whose share rose most (largest change first, ties by tag)."""
    keys = keys or []
    order = Window.partitionBy(*keys, "start").orderBy(F.col("change").desc(), F.col("tag").asc())
    ranked = change.where(F.col("change").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*keys, "start", "rank", "tag", "change")


def tag_concentration(result: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per window: how concentrated activity is on few tags.

    ``result`` is a popularity result (with ``keys`` such as ``community``). Uses the all-kinds
    level share: ``active_tags`` counts tags with a positive share, ``hhi`` is the sum of squared
    shares (1 when one tag holds everything, near 0 when activity is spread thin; null for a window
    without counted activity), and ``top_tag``/``top_share`` name the leading tag (ties by name).
    """
    keys = keys or []
    share = F.col(SHARE_COLUMNS[-1])
    per_window = result.groupBy(*keys, "start", "end").agg(
        F.count_if(share > 0).alias("active_tags"),
        F.sum(share * share).alias("hhi"),
    )
    order = Window.partitionBy(*keys, "start").orderBy(share.desc(), F.col("tag").asc())
    leaders = (
        result.where(share > 0)
        .withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") == 1)
        .select(*keys, "start", F.col("tag").alias("top_tag"), share.alias("top_share"))
    )
    return per_window.join(leaders, [*keys, "start"], "left").select(
        *keys, "start", "end", "active_tags", "hhi", "top_tag", "top_share"
    )
