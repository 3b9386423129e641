"""Approximate measures with bounded memory per group: HyperLogLog distinct counts and
Greenwald-Khanna quantile sketches, both merged map-side before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.functions import parse_day
from tagtrends.operators.posts import current_tagged_posts
from tagtrends.operators.tag_stats import first_answer_latency

DISTINCT_SIZE = 14
"""Binary logarithm of a distinct-count sketch's cells: a standard error of 0.7%. A sketch of few users stays a short list."""

QUANTILE_ACCURACY = 10_000
"""Accuracy of quantile sketches: rank error at most 1/10,000 of the group size."""


def approx_distinct_users_by_tag(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Estimated distinct active users per (site, tag, year): post owners and commenters."""
    lookup = current_tagged_posts(posts, ["owner_user_id"])
    owners = lookup.where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull()).select(
        "community", F.explode("tags").alias("tag"), F.year("creation_date").alias("year"),
        F.col("owner_user_id").alias("user_id"),
    )
    commenters = (
        comments.where(F.col("user_id").isNotNull())
        .select("community", "id", "post_id", "user_id", "creation_date")
        .distinct()
        .withColumn("_day", parse_day("creation_date"))
        .where(F.col("_day").isNotNull())
        .select("community", "post_id", F.year("_day").alias("year"), "user_id")
        .distinct()
        .join(lookup.select("community", "post_id", "tags"), ["community", "post_id"], "inner")
        .select("community", F.explode("tags").alias("tag"), "year", "user_id")
    )
    users = owners.unionByName(commenters)
    return users.groupBy("community", "tag", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(DISTINCT_SIZE))).cast("double").alias("users_estimate")
    )


def approx_answer_latency_quantiles(posts: DataFrame) -> DataFrame:
    """Per (site, tag) over all years: answered questions and estimated p50, p90, p99 hours to first answer."""
    lat = first_answer_latency(posts).select("community", F.explode("tags").alias("tag"), "hours")
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = lat.groupBy("community", "tag").agg(F.count(F.lit(1)).alias("answered_questions"), q.alias("_q"))
    return agg.select(
        "community", "tag", "answered_questions",
        F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"),
    )


def approx_reputation_quantiles(users: DataFrame) -> DataFrame:
    """Per site: user count and estimated reputation quartiles and 99th percentile."""
    q = F.percentile_approx("reputation", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    agg = users.groupBy("community").agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
    return agg.select(
        "community", "users",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
    )
