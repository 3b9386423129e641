"""How long questions wait for an answer, with those still waiting taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagtrends.functions import parse_time
from tagtrends.operators.popularity_sql import CURRENT_POSTS_CTE, POST_TAGS_CTE, time_sql
from tagtrends.operators.posts import current_tagged_posts, merge_post_versions


def answer_survival_by_tag(posts: DataFrame) -> DataFrame:
    """(community, tag, hour, at_risk, answered, unanswered_share): Kaplan-Meier curves of unanswered questions.

    A question waits until its first answer or, without one, until the latest time known of any post of its site; the
    second kind leaves the curve without lowering it, where a plain mean over answered questions would make every tag look fast. There is
    one row per tag and whole hour at which questions were answered: ``at_risk`` questions had waited that long, and ``unanswered_share`` is the
    estimated share that waits longer. Questions without a known time, or with answers of which none has one, are left out.
    """
    lookup = current_tagged_posts(posts)
    answers = lookup.where(~F.col("is_question")).groupBy("community", F.col("parent_id").alias("post_id")).agg(F.min("created_at").alias("first"), F.lit(True).alias("has_answers"))
    site_end = merge_post_versions(posts.select("community", "id", "last_activity_date", "creation_date")).groupBy("community").agg(F.max(parse_time("creation_date")).alias("last"))
    questions = lookup.where(F.col("is_question") & F.col("created_at").isNotNull()).select("community", "post_id", "tags", "created_at")
    known = questions.join(answers, ["community", "post_id"], "left").where("first IS NOT NULL OR has_answers IS NULL").join(site_end, "community")
    wait = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.coalesce("first", "last"))
    hours = F.greatest(F.lit(0).cast("bigint"), F.floor(wait / F.lit(3_600_000_000)))
    ended = known.select("community", F.explode("tags").alias("tag"), hours.alias("hour"), F.col("first").isNotNull().cast("bigint").alias("answered"))
    counts = ended.groupBy("community", "tag", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("answered").alias("answered"))

    of_tag = Window.partitionBy("community", "tag").orderBy("hour")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(of_tag.rowsBetween(Window.currentRow, Window.unboundedFollowing))).where("answered > 0")
    left = F.exp(F.sum(F.log1p(-F.col("answered") / F.col("at_risk"))).over(of_tag.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # once all are answered nothing is left, and nobody is at risk any more
    share = F.when(F.col("answered") == F.col("at_risk"), 0.0).otherwise(left)
    return at_risk.select("community", "tag", "hour", "at_risk", "answered", share.alias("unanswered_share"))


ANSWER_SURVIVAL_BY_TAG_SQL = f"""WITH {CURRENT_POSTS_CTE},
{POST_TAGS_CTE},
timed AS (
  SELECT p.community, p.post_id, p.is_question, p.tags, c.parent_id, {time_sql('c.creation_date')} AS t
  FROM post_tags p JOIN current_posts c ON p.community = c.community AND p.post_id = c.id
),
site AS (SELECT community, max({time_sql('creation_date')}) AS last FROM current_posts GROUP BY community),
answers AS (SELECT community, parent_id, min(t) AS first FROM timed WHERE NOT is_question GROUP BY ALL),
waits AS (
  SELECT q.community, unnest(q.tags) AS tag, a.first IS NOT NULL AS answered,
    greatest(0, CAST(floor((epoch_us(coalesce(a.first, s.last)) - epoch_us(q.t)) / 3600000000) AS BIGINT)) AS hour
  FROM timed q JOIN site s ON s.community = q.community LEFT JOIN answers a ON a.community = q.community AND a.parent_id = q.post_id
  WHERE q.is_question AND q.t IS NOT NULL AND (a.parent_id IS NULL OR a.first IS NOT NULL)
),
steps AS (
  SELECT w.community, w.tag, w.hour, count(*) AS answered,
    (SELECT count(*) FROM waits o WHERE o.community = w.community AND o.tag = w.tag AND o.hour >= w.hour) AS at_risk
  FROM waits w WHERE w.answered GROUP BY w.community, w.tag, w.hour
)
SELECT community, tag, hour, at_risk, answered, product(1 - answered / at_risk) OVER (PARTITION BY community, tag ORDER BY hour) AS unanswered_share FROM steps"""
