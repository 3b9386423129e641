"""Weekly patterns of tags: days that break them, and lasting changes of level.

Both read one row per activity (``community``, ``kind``, ``source_id``, raw ``tags``, raw ``creation_date``),
reduce it to counts per tag and day or week, and only then lay the counts out without gaps.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagtrends.functions import parse_day, parse_tags
from tagtrends.operators.popularity_sql import day_sql, tags_sql
from tagtrends.operators.windows import parse_date

EPOCH = date(1970, 1, 1)
#: How many earlier weeks a day is compared with.
WEEKS = 13
#: The fewest weeks on either side of a break.
FEWEST = 8


def daily_tag_activity(activity: DataFrame, start: str, end: str) -> DataFrame:
    """(community, tag, day, n): activities per tag and day within [start, end]; exact copies count once, rows without tags or a valid day not at all."""
    rows = activity.select("community", "kind", "source_id", "tags", "creation_date").distinct()
    named = rows.select("community", F.explode(parse_tags("tags")).alias("tag"), parse_day("creation_date").alias("day"))
    return named.where(F.col("day").between(F.lit(parse_date(start)), F.lit(parse_date(end)))).groupBy("community", "tag", "day").agg(F.count(F.lit(1)).alias("n"))


def tag_activity_anomalies(activity: DataFrame, start: str, end: str, least: float = 4.0) -> DataFrame:
    """(community, tag, day, activity, usual, spread, score): days on which a tag is far busier or quieter than usual.

    A day is compared with the same weekday of the 13 weeks before: ``usual`` is their median and ``spread`` the median
    distance from it, so that a single busy day does not shift the measure. ``score`` is the distance from ``usual`` in
    units of the spread, of chance (the square root of ``usual``) or of one activity, whichever is greatest.
    Days without activity count as 0 and can be anomalies. The first 13 weeks only serve as a base.
    """
    first, last = parse_date(start), parse_date(end)
    counts = daily_tag_activity(activity, start, end)
    every = counts.select("community", "tag").distinct().select("community", "tag", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    dense = every.join(counts, ["community", "tag", "day"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
    same_weekday = Window.partitionBy("community", "tag", F.dayofweek("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    middle = lambda values: F.get(F.array_sort(values), F.lit(WEEKS // 2)).cast("double")
    scored = (
        dense.withColumn("before", F.collect_list("n").over(same_weekday)).where(F.size("before") == WEEKS)
        .withColumn("usual", middle(F.col("before")))
        .withColumn("spread", middle(F.transform("before", lambda n: F.abs(n - F.col("usual")))))
        .withColumn("score", (F.col("n") - F.col("usual")) / F.greatest(F.lit(1.0), "spread", F.sqrt("usual")))
    )
    return scored.where(F.abs("score") >= least).select("community", "tag", "day", F.col("n").alias("activity"), "usual", "spread", "score")


def weekly_shares(activity: DataFrame, start: str, end: str) -> tuple[DataFrame, int, int]:
    """(community, tag, week, share) without gaps, and the first and the last week.

    Weeks are the whole ones within [start, end], seven days each and numbered from 1970-01-01. A tag's share is its part of all the
    site's tag activity in the week, 0 in weeks without any.
    """
    first, last = -(-(parse_date(start) - EPOCH).days // 7), ((parse_date(end) - EPOCH).days + 1) // 7 - 1
    week = F.floor(F.datediff("day", F.lit(EPOCH)) / 7)
    bounds = [EPOCH + timedelta(7 * first), EPOCH + timedelta(7 * last + 6)]
    counts = daily_tag_activity(activity, *map(str, bounds)).groupBy("community", "tag", week.alias("week")).agg(F.sum("n").alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("community", "week")))
    every = shares.select("community", "tag").distinct().select("community", "tag", F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint"))).alias("week"))
    dense = every.join(shares, ["community", "tag", "week"], "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
    return dense.select("community", "tag", "week", "share"), first, last


def tag_trend_breaks(activity: DataFrame, start: str, end: str) -> DataFrame:
    """(community, tag, break_start, share_before, share_after, explained): when a tag's share of its site moved to a new level.

    The whole weeks within [start, end] (seven days each, counted from 1970-01-01) are cut in two where the shares of
    both parts lie closest to their own means; of equally good cuts the first one counts. ``explained`` is the part of the share's variation
    that the two levels account for: near 1 for a clean step, near 0 for mere noise. Tags with an unvarying share are absent.
    """
    dense, first, last = weekly_shares(activity, start, end)
    weeks, of_tag = last - first + 1, Window.partitionBy("community", "tag")
    so_far = of_tag.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)

    # the cut that leaves the least variation within the parts is the one with the most between them
    before, after = F.col("week") - first, last + 1 - F.col("week")
    cuts = (
        dense.withColumn("sum", F.sum("share").over(so_far)).withColumn("all", F.sum("share").over(of_tag))
        .withColumn("whole", F.sum((F.col("share") - F.col("all") / weeks) ** 2).over(of_tag))
        .where((before >= FEWEST) & (after >= FEWEST) & (F.col("whole") > 1e-18))
        .withColumn("share_before", F.col("sum") / before).withColumn("share_after", (F.col("all") - F.col("sum")) / after)
        .withColumn("between", before * after / weeks * (F.col("share_before") - F.col("share_after")) ** 2)
        .withColumn("most", F.max("between").over(of_tag))
    )
    # rounding must not decide between equal cuts
    best = cuts.where(F.col("between") >= F.col("most") * (1 - 1e-11)).groupBy("community", "tag").agg(F.min(F.struct("week", "share_before", "share_after", "between", "whole")).alias("cut"))
    day: Column = F.date_add(F.lit(EPOCH), (F.col("cut.week") * 7).cast("int"))
    return best.select("community", "tag", day.alias("break_start"), "cut.share_before", "cut.share_after", F.least(F.lit(1.0), F.col("cut.between") / F.col("cut.whole")).alias("explained"))


_NAMED = f"""named AS (
  SELECT community, unnest({tags_sql('tags')}) AS tag, {day_sql('creation_date')} AS day
  FROM (SELECT DISTINCT * FROM busy_activity) WHERE tags IS NOT NULL
)"""

TAG_ACTIVITY_ANOMALIES_SQL = f"""WITH {_NAMED},
counts AS (SELECT community, tag, day, count(*) AS n FROM named WHERE day BETWEEN DATE '{{start}}' AND DATE '{{end}}' GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '{{start}}', DATE '{{end}}', INTERVAL 1 DAY)) AS DATE) AS day),
dense AS (
  SELECT t.community, t.tag, d.day, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT community, tag FROM counts) t CROSS JOIN days d LEFT JOIN counts c ON c.community = t.community AND c.tag = t.tag AND c.day = d.day
),
paired AS (
  SELECT a.community, a.tag, a.day, a.n, b.n AS earlier, median(b.n) OVER (PARTITION BY a.community, a.tag, a.day) AS usual
  FROM dense a JOIN dense b ON a.community = b.community AND a.tag = b.tag AND (a.day - b.day) % 7 = 0 AND a.day - b.day BETWEEN 7 AND 91
  WHERE a.day >= DATE '{{start}}' + 91
),
scored AS (SELECT community, tag, day, n AS activity, usual, median(abs(earlier - usual)) AS spread FROM paired GROUP BY ALL)
SELECT *, (activity - usual) / greatest(1, spread, sqrt(usual)) AS score FROM scored WHERE abs((activity - usual) / greatest(1, spread, sqrt(usual))) >= 4"""

WEEKLY_SHARES_CTE = f"""WITH {_NAMED},
bounds AS (SELECT CAST(ceil((DATE '{{start}}' - DATE '1970-01-01') / 7) AS INT) AS lo, CAST(floor((DATE '{{end}}' - DATE '1970-01-01' + 1) / 7) - 1 AS INT) AS hi),
counts AS (SELECT community, tag, CAST(floor((day - DATE '1970-01-01') / 7) AS INT) AS w, count(*) AS n FROM named WHERE day IS NOT NULL GROUP BY ALL),
inside AS (SELECT community, tag, w, n FROM counts, bounds WHERE w BETWEEN lo AND hi),
totals AS (SELECT community, w, sum(n) AS total FROM inside GROUP BY ALL),
dense AS (
  SELECT t.community, t.tag, g.w, coalesce(i.n / s.total, 0) AS x
  FROM (SELECT DISTINCT community, tag FROM inside) t CROSS JOIN (SELECT unnest(range(lo, hi + 1)) AS w FROM bounds) g
  LEFT JOIN inside i ON i.community = t.community AND i.tag = t.tag AND i.w = g.w LEFT JOIN totals s ON s.community = t.community AND s.w = g.w
)"""

TAG_TREND_BREAKS_SQL = f"""{WEEKLY_SHARES_CTE},
cuts AS (
  SELECT a.community, a.tag, a.w, avg(b.x) FILTER (WHERE b.w < a.w) AS share_before, avg(b.x) FILTER (WHERE b.w >= a.w) AS share_after,
    var_pop(b.x) FILTER (WHERE b.w < a.w) * count(*) FILTER (WHERE b.w < a.w) + var_pop(b.x) FILTER (WHERE b.w >= a.w) * count(*) FILTER (WHERE b.w >= a.w) AS inner_sum,
    var_pop(b.x) * count(*) AS whole
  FROM dense a JOIN dense b ON a.community = b.community AND a.tag = b.tag, bounds WHERE a.w BETWEEN lo + 8 AND hi - 7 GROUP BY a.community, a.tag, a.w
),
best AS (SELECT *, row_number() OVER (PARTITION BY community, tag ORDER BY round(inner_sum / whole, 12), w) AS r FROM cuts WHERE whole > 1e-18)
SELECT community, tag, CAST(DATE '1970-01-01' + CAST(7 * w AS INTEGER) AS DATE) AS break_start, share_before, share_after, 1 - inner_sum / whole AS explained FROM best WHERE r = 1"""
