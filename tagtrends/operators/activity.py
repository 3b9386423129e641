"""Activity: every question, answer, comment, vote, history row and link, attributed to tags.

Comments, votes, post history and post links reach a tag through the post they point at. The
tag lookup (one row per post) is joined once for all four tables together.

Scale notes. A few posts draw most votes, so joining raw votes to the lookup would send a hot
post's votes to one task. :func:`pointer_day_counts` first removes exact copies (shuffled by the
row's own id, which spreads evenly), then counts rows per (site, post, day, kind) with map-side
combining, so at most one row per (post, day, kind) reaches the lookup join.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.functions import parse_day, parse_time

POINTER_KINDS = ("c", "v", "ph", "pl")
"""Kinds that reach tags through their ``post_id``: comments, votes, post history, post links."""


def _range_prefilter(text: Column, start: date | None, end: date | None) -> Column:
    """A cheap text-range test implied by 'the parsed day is in [start, end]'.

    Valid time texts begin with the ISO day, so a row whose day is in range has a text between
    the two bounds. The test is pushed to the Parquet scan and skips row groups; the exact day
    test still follows.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (text >= F.lit(start.isoformat()))
    if end is not None:
        cond = cond & (text < F.lit((end + timedelta(days=1)).isoformat()))
    return cond


def _day_in_range(day: Column, start: date | None, end: date | None) -> Column:
    cond = day.isNotNull()
    if start is not None:
        cond = cond & (day >= F.lit(start))
    if end is not None:
        cond = cond & (day <= F.lit(end))
    return cond


def pointer_rows(
    comments: DataFrame, votes: DataFrame, post_history: DataFrame, post_links: DataFrame
) -> DataFrame:
    """Distinct rows of the four pointer tables as (community, kind, source_id, post_id, time_text)."""
    frames = []
    for kind, df in zip(POINTER_KINDS, (comments, votes, post_history, post_links)):
        frames.append(
            df.select(
                "community",
                F.lit(kind).alias("kind"),
                F.col("id").alias("source_id"),
                "post_id",
                F.col("creation_date").alias("time_text"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    # Rows equal in (community, id) are copies, so the projection's distinct rows are the table's.
    return out.distinct()


def pointer_day_counts(
    comments: DataFrame,
    votes: DataFrame,
    post_history: DataFrame,
    post_links: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """(community, post_id, creation_date, kind, n): distinct pointer rows per post, day and kind."""
    rows = pointer_rows(
        *(
            df.where(_range_prefilter(F.col("creation_date"), start, end))
            for df in (comments, votes, post_history, post_links)
        )
    )
    dated = rows.withColumn("creation_date", parse_day("time_text")).where(
        _day_in_range(F.col("creation_date"), start, end)
    )
    return dated.groupBy("community", "post_id", "creation_date", "kind").agg(F.count(F.lit(1)).alias("n"))


def tagged_day_counts(
    lookup: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    post_history: DataFrame,
    post_links: DataFrame,
    start: date | None = None,
    end: date | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """(community, creation_date, kind, n, tags): activity counts per post and day with the post's tags.

    Questions and answers come from the lookup itself (one each, on the post's day); the pointer
    tables are pre-aggregated and joined to the lookup once. ``days`` (community, creation_date),
    when given, keeps only activity on those days, before the lookup join.
    """
    pointer = pointer_day_counts(comments, votes, post_history, post_links, start, end)
    if days is not None:
        pointer = pointer.join(days, ["community", "creation_date"], "left_semi")
    joined = pointer.join(lookup.select("community", "post_id", "tags"), ["community", "post_id"], "inner").select(
        "community", "creation_date", "kind", "n", "tags"
    )
    own = lookup.where(_day_in_range(F.col("creation_date"), start, end)).select(
        "community",
        "creation_date",
        F.when(F.col("is_question"), F.lit("q")).otherwise(F.lit("a")).alias("kind"),
        F.lit(1).cast("bigint").alias("n"),
        "tags",
    )
    if days is not None:
        own = own.join(days, ["community", "creation_date"], "left_semi")
    return own.unionByName(joined)


def tag_activity(
    lookup: DataFrame, comments: DataFrame, votes: DataFrame, post_history: DataFrame, post_links: DataFrame
) -> DataFrame:
    """All activity as (community, kind, source_id, tag, creation_date), one row per activity and tag.

    Kinds 'q' and 'a' are the lookup's posts on their own day; 'c', 'v', 'ph' and 'pl' are the
    distinct rows of the pointer tables whose ``post_id`` is a lookup post of the same site.
    Activities with an invalid day are left out; a post with an invalid day still lends its tags.
    """
    own = lookup.where(F.col("creation_date").isNotNull()).select(
        "community",
        F.when(F.col("is_question"), F.lit("q")).otherwise(F.lit("a")).alias("kind"),
        F.col("post_id").alias("source_id"),
        "tags",
        "creation_date",
    )
    pointer = (
        pointer_rows(comments, votes, post_history, post_links)
        .withColumn("creation_date", parse_day("time_text"))
        .where(F.col("creation_date").isNotNull())
        .join(lookup.select("community", "post_id", "tags"), ["community", "post_id"], "inner")
        .select("community", "kind", "source_id", "tags", "creation_date")
    )
    return (
        own.unionByName(pointer)
        .select("community", "kind", "source_id", F.explode("tags").alias("tag"), "creation_date")
    )


def activity_counts_by(
    lookup: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    post_history: DataFrame,
    post_links: DataFrame,
    bucket,
    name: str,
) -> DataFrame:
    """(community, kind, <name>, n): distinct activities (each counted once, whatever its tags).

    ``bucket`` maps the activity's time (``timestamp_ntz``) to a grouping value, such as its year or
    hour. Only activities of :func:`tag_activity` count: a lookup post or a pointer row whose post
    is in the lookup, with a valid day. Pointer rows are counted per post first, so the semi-join
    with the lookup sees at most one row per (post, kind, bucket).
    """
    rows = pointer_rows(comments, votes, post_history, post_links).withColumn("_t", parse_time("time_text"))
    per_post = (
        rows.where(F.col("_t").isNotNull())
        .groupBy("community", "post_id", "kind", bucket(F.col("_t")).alias(name))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(lookup.select("community", "post_id"), ["community", "post_id"], "left_semi")
        .select("community", "kind", name, "n")
    )
    own = lookup.where(F.col("created_at").isNotNull()).select(
        "community",
        F.when(F.col("is_question"), F.lit("q")).otherwise(F.lit("a")).alias("kind"),
        bucket(F.col("created_at")).alias(name),
        F.lit(1).cast("bigint").alias("n"),
    )
    return own.unionByName(per_post).groupBy("community", "kind", name).agg(F.sum("n").cast("bigint").alias("n"))
