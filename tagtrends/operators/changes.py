"""Which days new dump rows can change.

A count for a (site, day, tag) depends on the activity of that day and on the tags of the posts
it points at. New rows therefore change:

* the day of each new comment, vote, history row or link;
* for each post with a new row (a new post, or another version whose tags may differ): the day of
  the post itself, of its answers, and of every comment, vote, history row and link on the post or
  on those answers, since all of them take their tags from it.

Finding the second group is a semi-join of the stored rows with the (usually few) changed posts,
so only key columns of the stored tables are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.functions import parse_day
from tagtrends.operators.posts import merge_post_versions

POINTER_TABLES = ("comments", "votes", "post_history", "post_links")


def affected_days(stored, new) -> DataFrame:
    """(community, creation_date) of the days whose counts rows in ``new`` can change.

    ``stored`` and ``new`` provide posts, comments, votes, post_history and post_links (e.g.
    :class:`~tagtrends.sources.staged.Dump`); ``stored`` must already include the new rows.
    """
    changed = new.posts.select("community", F.col("id").alias("post_id")).distinct()
    current = merge_post_versions(stored.posts.select("community", "id", "last_activity_date", "parent_id", "creation_date"))
    answers = current.join(changed.withColumnRenamed("post_id", "parent_id"), ["community", "parent_id"], "left_semi")
    affected = changed.unionByName(answers.select("community", F.col("id").alias("post_id"))).distinct()

    days = [
        current.join(affected.withColumnRenamed("post_id", "id"), ["community", "id"], "left_semi").select(
            "community", parse_day("creation_date").alias("creation_date")
        )
    ]
    for name in POINTER_TABLES:
        days.append(new.table(name).select("community", parse_day("creation_date").alias("creation_date")))
        days.append(
            stored.table(name).join(affected, ["community", "post_id"], "left_semi").select(
                "community", parse_day("creation_date").alias("creation_date")
            )
        )
    out = days[0]
    for d in days[1:]:
        out = out.unionByName(d)
    return out.where(F.col("creation_date").isNotNull()).distinct()
