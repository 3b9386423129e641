"""Network-wide and site-level activity measures: tag popularity across sites, site shares,
activity profiles and accounts that span sites."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.functions import parse_day
from tagtrends.operators.activity import activity_counts_by, tagged_day_counts
from tagtrends.operators.posts import current_post_tags, current_tagged_posts, merge_post_versions
from tagtrends.operators.popularity import dictionary
from tagtrends.operators.windows import parse_date


def _lookup(dump) -> DataFrame:
    return current_tagged_posts(dump.posts)


def tag_year_activity(dump, start: date | None = None, end: date | None = None, by: str = "year") -> DataFrame:
    """(community, <by>, tag, activity): tag_activity rows per site, period and tag, dictionary tags only."""
    lookup = current_post_tags(dump.posts)
    tagged = tagged_day_counts(lookup, dump.comments, dump.votes, dump.post_history, dump.post_links, start, end)
    period = F.year("creation_date") if by == "year" else F.col("creation_date")
    per_tag = (
        tagged.select("community", period.alias(by), "n", F.explode("tags").alias("tag"))
        .groupBy("community", by, "tag")
        .agg(F.sum("n").cast("bigint").alias("activity"))
    )
    return per_tag.join(dictionary(dump.tags), ["community", "tag"], "left_semi")


def network_tag_popularity(dump) -> DataFrame:
    """Per (year, tag name) across all sites: activity, number of sites and share of the year's activity."""
    per_site = tag_year_activity(dump)
    per_name = per_site.groupBy("year", "tag").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("activity").cast("bigint").alias("activity")
    )
    year_total = F.sum("activity").over(Window.partitionBy("year"))
    return per_name.withColumn("share", F.col("activity") / year_total).select("year", "tag", "sites", "activity", "share")


def approx_top_tags(dump, threshold: float = 0.01) -> DataFrame:
    """Heavy hitters: tag names holding at least ``threshold`` of a year's network activity.

    The shares are exact: a single aggregation with map-side combining counts every name, which
    is as cheap as a sketch here and never misses or invents a heavy hitter.
    """
    pop = network_tag_popularity(dump)
    return pop.where(F.col("share") >= threshold).select("year", "tag", F.col("share").alias("share_estimate"))


def community_activity_share(dump) -> DataFrame:
    """Per (year, site): distinct activities (each once, whatever its tags) and share of the year."""
    lookup = _lookup(dump)
    counts = activity_counts_by(
        lookup, dump.comments, dump.votes, dump.post_history, dump.post_links, lambda t: F.year(t), "year"
    )
    per_site = counts.groupBy("year", "community").agg(F.sum("n").cast("bigint").alias("activity"))
    total = F.sum("activity").over(Window.partitionBy("year"))
    return per_site.withColumn("share", F.col("activity") / total)


def hourly_activity_profile(dump) -> DataFrame:
    """Per (site, kind, hour of day in UTC): distinct activities. Votes carry only a day (hour 0)."""
    lookup = _lookup(dump)
    counts = activity_counts_by(
        lookup, dump.comments, dump.votes, dump.post_history, dump.post_links, lambda t: F.hour(t), "hour"
    )
    return counts.select("community", "kind", "hour", F.col("n").alias("activities"))


def quarterly_activity_counts(dump) -> DataFrame:
    """Rows per (site, table, year, quarter of the row's day): current posts and distinct other rows."""
    posts = merge_post_versions(dump.posts.select("community", "id", "last_activity_date", "creation_date"))
    frames = [posts.select("community", F.lit("posts").alias("table_name"), "creation_date")]
    for name in ("comments", "votes", "post_history", "post_links"):
        df = dump.table(name).select("community", "id", "creation_date").distinct()
        frames.append(df.select("community", F.lit(name).alias("table_name"), "creation_date"))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    dated = rows.withColumn("_day", parse_day("creation_date")).where(F.col("_day").isNotNull())
    return dated.groupBy(
        "community", "table_name", F.year("_day").alias("year"), F.quarter("_day").alias("quarter")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def cross_site_accounts(dump) -> DataFrame:
    """Per network account: sites used, total reputation, and current posts written on any site.

    Posts are counted per (site, owner) before meeting the users table, so the shared automation
    account (-1 on every site) is a handful of pre-aggregated rows, not a hot join key.
    """
    posts = merge_post_versions(dump.posts.select("community", "id", "last_activity_date", "owner_user_id"))
    per_owner = (
        posts.where(F.col("owner_user_id").isNotNull())
        .groupBy("community", F.col("owner_user_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("_posts"))
    )
    users = dump.users.where(F.col("account_id").isNotNull()).select("community", "id", "account_id", "reputation")
    joined = users.join(per_owner, ["community", "id"], "left")
    return joined.groupBy("account_id").agg(
        F.countDistinct("community").alias("sites"),
        F.sum("reputation").cast("bigint").alias("total_reputation"),
        F.coalesce(F.sum("_posts"), F.lit(0)).cast("bigint").alias("posts"),
    )


def activity_rank_tags(dump, start: str | date, end: str | date, k: int) -> DataFrame:
    """Per site, the ``k`` dictionary tags with the most activity in [start, end] (ties by name)."""
    s, e = parse_date(start), parse_date(end)
    lookup = current_post_tags(dump.posts)
    tagged = tagged_day_counts(lookup, dump.comments, dump.votes, dump.post_history, dump.post_links, s, e)
    per_tag = (
        tagged.select("community", "n", F.explode("tags").alias("tag"))
        .groupBy("community", "tag")
        .agg(F.sum("n").alias("_a"))
    )
    scored = dictionary(dump.tags).join(per_tag, ["community", "tag"], "left").withColumn(
        "activity", F.coalesce(F.col("_a"), F.lit(0)).cast("bigint")
    )
    order = Window.partitionBy("community").orderBy(F.col("activity").desc(), F.col("tag").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("community", "rank", "tag", "activity")


def rolling_tag_share(dump, start: str | date, end: str | date, length_days: int = 28, step_days: int = 7) -> DataFrame:
    """Each dictionary tag's share of activity in windows of ``length_days`` sliding by ``step_days``.

    Windows start at 1970-01-01 plus a multiple of the step. Daily per-tag counts are computed
    once and each day is then added to the ``length_days / step_days`` windows holding it.
    """
    if length_days % step_days:
        raise ValueError("window length must be a multiple of the step")
    s, e = parse_date(start), parse_date(end)
    daily = tag_year_activity(dump, s, e, by="creation_date")
    first_start = F.date_sub("creation_date", F.pmod(F.unix_date("creation_date"), F.lit(step_days)))
    offsets = F.array(*[F.lit(i * step_days) for i in range(length_days // step_days)])
    per_window = (
        daily.select("community", "tag", "activity", F.explode(offsets).alias("_back"), first_start.alias("_s0"))
        .select("community", "tag", "activity", F.date_sub("_s0", F.col("_back")).alias("start"))
        .groupBy("community", "start", "tag")
        .agg(F.sum("activity").cast("bigint").alias("activity"))
    )
    total = F.sum("activity").over(Window.partitionBy("community", "start"))
    return per_window.select(
        "community", "start", F.date_add("start", length_days).alias("end"), "tag", "activity",
        (F.col("activity") / total).alias("share"),
    )
