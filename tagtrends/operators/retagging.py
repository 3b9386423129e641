"""Activity by the tags a question held at the time, beside its current tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagtrends.functions import parse_tags, parse_time
from tagtrends.operators.activity import pointer_rows
from tagtrends.operators.posts import current_tagged_posts

TAG_REVISIONS = (3, 6, 9)
"""History types that set a question's tags: first version, edit, rollback."""


def retagging_effect(dump) -> DataFrame:
    """(community, year, tag, held_activity, current_activity): yearly activity of each tag, then and now.

    Held are the tags of the question's latest tag revision at or before the activity; before the first revision
    those of the first, and without revisions the current ones. Activity is counted per question and time
    before it meets the revisions, so a question that draws most votes brings one row per day of votes.
    """
    posts = current_tagged_posts(dump.posts).select("community", "post_id", F.coalesce("parent_id", "post_id").alias("question"), "tags", F.col("created_at").alias("time"))
    pointers = (
        pointer_rows(dump.comments, dump.votes, dump.post_history, dump.post_links)
        .groupBy("community", "post_id", parse_time("time_text").alias("time")).agg(F.count(F.lit(1)).alias("n"))
        .join(posts.drop("time"), ["community", "post_id"])
    )
    activity = posts.withColumn("n", F.lit(1).cast("bigint")).unionByName(pointers).where("time IS NOT NULL")
    activity = activity.groupBy("community", "question", "time", "tags").agg(F.sum("n").alias("n"))

    history = dump.post_history.where(F.col("post_history_type_id").isin(*TAG_REVISIONS) & F.col("text").isNotNull())
    revisions = history.select("community", F.col("post_id").alias("question"), parse_time("creation_date").alias("time"), "id", parse_tags("text").alias("held")).where("time IS NOT NULL").distinct()

    both = revisions.unionByName(activity, allowMissingColumns=True)
    of_question = Window.partitionBy("community", "question")
    so_far = of_question.orderBy("time", F.col("n").isNotNull(), "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earliest = F.min(F.when(F.col("n").isNull(), F.struct("time", -F.col("id"), "held"))).over(of_question)["held"]
    held = F.coalesce(F.last("held", ignorenulls=True).over(so_far), earliest, "tags")
    counted = both.select("community", "time", "n", "tags", held.alias("then")).where("n IS NOT NULL").groupBy("community", F.year("time").alias("year"), "tags", "then").agg(F.sum("n").alias("n"))
    none = F.lit(0).cast("bigint")
    named = counted.select("community", "year", F.explode("then").alias("tag"), F.col("n").alias("held"), none.alias("now")).unionByName(
        counted.select("community", "year", F.explode("tags").alias("tag"), none.alias("held"), F.col("n").alias("now"))
    )
    return named.groupBy("community", "year", "tag").agg(F.sum("held").alias("held_activity"), F.sum("now").alias("current_activity"))
