"""Per-tag analyses of questions, answers, votes, edits and badges, per site and year.

All start from the current post versions and the tag lookup. Measures that are per question
are computed on question rows first and exploded to tags last, so each aggregation is a single
keyed groupBy with map-side combining; a hot tag never gathers raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.functions import parse_day
from tagtrends.operators.posts import current_tagged_posts
from tagtrends.operators.quantiles import grouped_median


def _questions(posts: DataFrame, extra: list[str] = ()) -> DataFrame:
    lookup = current_tagged_posts(posts, extra)
    return lookup.where(F.col("is_question"))


def _answered_questions(lookup: DataFrame) -> DataFrame:
    """(community, post_id): questions named as parent by at least one lookup answer."""
    return (
        lookup.where(~F.col("is_question"))
        .select("community", F.col("parent_id").alias("post_id"))
        .distinct()
        .withColumn("_answered", F.lit(True))
    )


def _rate_by_tag(questions: DataFrame, flag: str, name: str) -> DataFrame:
    """Per (community, tag, year): questions, the count with ``flag`` true as ``name``, and their rate."""
    rows = questions.where(F.col("creation_date").isNotNull()).select(
        "community", F.year("creation_date").alias("year"), F.explode("tags").alias("tag"), F.col(flag).alias("_f")
    )
    agg = rows.groupBy("community", "tag", "year").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if(F.col("_f")).alias(name)
    )
    return agg.select(
        "community", "tag", "year", "questions", name, (F.col(name) / F.col("questions")).alias("rate")
    )


def unanswered_rate_by_tag(posts: DataFrame) -> DataFrame:
    """Share of each tag's questions that no lookup answer names as parent, per site and year."""
    lookup = current_tagged_posts(posts, ["owner_user_id"])
    questions = lookup.where(F.col("is_question"))
    flagged = questions.join(_answered_questions(lookup), ["community", "post_id"], "left").withColumn(
        "_unanswered", F.col("_answered").isNull()
    )
    return _rate_by_tag(flagged, "_unanswered", "unanswered")


def accepted_answer_rate_by_tag(posts: DataFrame) -> DataFrame:
    """Share of each tag's questions whose accepted answer is a lookup answer to that question."""
    lookup = current_tagged_posts(posts, ["accepted_answer_id"])
    questions = lookup.where(F.col("is_question"))
    answers = lookup.where(~F.col("is_question")).select(
        "community",
        F.col("post_id").alias("accepted_answer_id"),
        F.col("parent_id").alias("post_id"),
        F.lit(True).alias("_accepted"),
    )
    flagged = questions.join(answers, ["community", "accepted_answer_id", "post_id"], "left").withColumn(
        "_acc", F.coalesce(F.col("_accepted"), F.lit(False))
    )
    return _rate_by_tag(flagged, "_acc", "accepted")


def closed_question_rate_by_tag(posts: DataFrame) -> DataFrame:
    """Share of each tag's questions whose closed date parses to a day."""
    questions = _questions(posts, ["closed_date"]).withColumn("_closed", parse_day("closed_date").isNotNull())
    return _rate_by_tag(questions, "_closed", "closed")


def duplicate_rate_by_tag(posts: DataFrame, post_links: DataFrame) -> DataFrame:
    """Share of each tag's questions that are the ``post_id`` end of a duplicate link (type 3)."""
    dup = (
        post_links.where(F.col("link_type_id") == 3)
        .select("community", "post_id")
        .distinct()
        .withColumn("_dup", F.lit(True))
    )
    questions = _questions(posts).join(dup, ["community", "post_id"], "left").withColumn(
        "_is_dup", F.coalesce(F.col("_dup"), F.lit(False))
    )
    return _rate_by_tag(questions, "_is_dup", "duplicates")


def question_score_by_tag(posts: DataFrame) -> DataFrame:
    """Per (community, tag, year): questions, mean score, total views and mean answer count."""
    q = _questions(posts, ["score", "view_count", "answer_count"]).where(F.col("creation_date").isNotNull())
    rows = q.select(
        "community", F.year("creation_date").alias("year"), F.explode("tags").alias("tag"),
        "score", "view_count", "answer_count",
    )
    return rows.groupBy("community", "tag", "year").agg(
        F.count(F.lit(1)).alias("questions"),
        F.avg("score").alias("mean_score"),
        F.sum("view_count").cast("bigint").alias("total_views"),
        F.avg("answer_count").alias("mean_answers"),
    )


def first_answer_latency(posts: DataFrame) -> DataFrame:
    """(community, post_id, tags, creation_date, hours): questions with a known time and their
    earliest lookup answer with a known time; hours may be negative (clock skew)."""
    lookup = current_tagged_posts(posts)
    first = (
        lookup.where(~F.col("is_question") & F.col("created_at").isNotNull())
        .groupBy("community", F.col("parent_id").alias("post_id"))
        .agg(F.min("created_at").alias("_first"))
    )
    questions = lookup.where(F.col("is_question") & F.col("created_at").isNotNull())
    joined = questions.join(first, ["community", "post_id"], "inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("_first"))
    return joined.select("community", "post_id", "tags", "creation_date", (micros / F.lit(3_600_000_000.0)).alias("hours"))


def answer_latency_by_tag(posts: DataFrame) -> DataFrame:
    """Per (community, tag, year of the question's day): answered questions and exact median hours."""
    lat = first_answer_latency(posts).where(F.col("creation_date").isNotNull())
    rows = lat.select("community", F.explode("tags").alias("tag"), F.year("creation_date").alias("year"), "hours")
    return grouped_median(rows, ["community", "tag", "year"], "hours", "answered_questions", "median_hours").select(
        "community", "tag", "year", "answered_questions", "median_hours"
    )


def vote_type_breakdown_by_tag(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Distinct votes on each tag's posts per (community, tag, year of the vote day, vote type)."""
    lookup = current_tagged_posts(posts)
    counted = (
        votes.select("community", "id", "post_id", "vote_type_id", "creation_date")
        .distinct()
        .withColumn("_day", parse_day("creation_date"))
        .where(F.col("_day").isNotNull())
        .groupBy("community", "post_id", F.year("_day").alias("year"), "vote_type_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = counted.join(lookup.select("community", "post_id", "tags"), ["community", "post_id"], "inner")
    return (
        joined.select("community", F.explode("tags").alias("tag"), "year", "vote_type_id", "_n")
        .groupBy("community", "tag", "year", "vote_type_id")
        .agg(F.sum("_n").cast("bigint").alias("votes"))
    )


def _change_kind(type_id):
    return (
        F.when(type_id.isin(1, 4, 7), F.lit("title"))
        .when(type_id.isin(2, 5, 8), F.lit("body"))
        .when(type_id.isin(3, 6, 9), F.lit("tags"))
        .otherwise(F.lit("other"))
    )


def edit_activity_by_tag(posts: DataFrame, post_history: DataFrame) -> DataFrame:
    """History rows on each tag's posts by field changed: rows and distinct revisions per year."""
    lookup = current_tagged_posts(posts)
    counted = (
        post_history.select("community", "id", "post_id", "post_history_type_id", "revision_guid", "creation_date")
        .distinct()
        .withColumn("_day", parse_day("creation_date"))
        .where(F.col("_day").isNotNull())
        .groupBy(
            "community", "post_id", F.year("_day").alias("year"),
            _change_kind(F.col("post_history_type_id")).alias("change"), "revision_guid",
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = counted.join(lookup.select("community", "post_id", "tags"), ["community", "post_id"], "inner")
    return (
        joined.select("community", F.explode("tags").alias("tag"), "year", "change", "revision_guid", "_n")
        .groupBy("community", "tag", "year", "change")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.countDistinct("revision_guid").alias("revisions"))
    )


def tag_badge_awards(badges: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag badges per (community, name, year, class): awards, distinct users, and dictionary membership."""
    awarded = (
        badges.where(F.col("tag_based"))
        .distinct()
        .withColumn("_day", parse_day("date"))
        .where(F.col("_day").isNotNull())
    )
    agg = awarded.groupBy("community", "name", F.year("_day").alias("year"), "class").agg(
        F.count(F.lit(1)).alias("awards"), F.countDistinct("user_id").alias("users")
    )
    names = tags.select("community", F.col("tag_name").alias("name")).distinct().withColumn("_in", F.lit(True))
    return agg.join(names, ["community", "name"], "left").select(
        "community", "name", "year", "class", "awards", "users",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_dictionary"),
    )


def tag_first_seen(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """First and last day each dictionary tag was used on a question, and the number of such questions."""
    q = _questions(posts).where(F.col("creation_date").isNotNull())
    used = q.select("community", F.explode("tags").alias("tag"), "creation_date")
    names = tags.select("community", F.col("tag_name").alias("tag")).distinct()
    return (
        used.join(names, ["community", "tag"], "left_semi")
        .groupBy("community", "tag")
        .agg(
            F.min("creation_date").alias("first_day"),
            F.max("creation_date").alias("last_day"),
            F.count(F.lit(1)).alias("questions"),
        )
    )


def unknown_tags(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Names on questions that the site's dictionary lacks (exact match), with counts and first day."""
    used = _questions(posts).select("community", F.explode("tags").alias("tag"), "creation_date")
    names = tags.select("community", F.col("tag_name").alias("tag")).distinct()
    return (
        used.join(names, ["community", "tag"], "left_anti")
        .groupBy("community", "tag")
        .agg(F.count(F.lit(1)).alias("question_count"), F.min("creation_date").alias("first_day"))
    )


def tag_count_audit(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Each dictionary tag's stored count against the number of questions carrying it."""
    computed = (
        _questions(posts)
        .select("community", F.explode("tags").alias("tag_name"))
        .groupBy("community", "tag_name")
        .agg(F.count(F.lit(1)).alias("_computed"))
    )
    stored = tags.select("community", "tag_name", F.col("count").alias("stored_count")).distinct()
    joined = stored.join(computed, ["community", "tag_name"], "left").withColumn(
        "computed_count", F.coalesce(F.col("_computed"), F.lit(0)).cast("bigint")
    )
    return joined.select(
        "community", "tag_name", "stored_count", "computed_count",
        (F.col("stored_count") - F.col("computed_count")).alias("difference"),
    )


def tag_cooccurrence(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """How often two dictionary tags label the same question, per site, with their Jaccard ratio.

    Pairs come from each question's own tag list (a handful of names), generated with array
    functions in binary name order, so no tag's questions are ever paired with each other.
    Pair counts and per-tag question counts are single aggregations with map-side combining; the
    dictionary is joined to the counts.
    """
    names = tags.select("community", F.col("tag_name").alias("tag")).distinct()
    questions = _questions(posts).select("community", "post_id", F.array_sort("tags").alias("t"))
    pairs = questions.select(
        "community",
        F.explode(
            F.flatten(
                F.transform(
                    "t",
                    lambda a, i: F.transform(
                        F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p"),
    ).select("community", "p.tag_a", "p.tag_b")
    both = pairs.groupBy("community", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions"))
    per_tag = (
        questions.select("community", F.explode("t").alias("tag"))
        .groupBy("community", "tag")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(names, ["community", "tag"], "left_semi")
    )
    joined = both.join(
        per_tag.select("community", F.col("tag").alias("tag_a"), F.col("_n").alias("_na")), ["community", "tag_a"]
    ).join(per_tag.select("community", F.col("tag").alias("tag_b"), F.col("_n").alias("_nb")), ["community", "tag_b"])
    return joined.select(
        "community", "tag_a", "tag_b", "questions",
        (F.col("questions") / (F.col("_na") + F.col("_nb") - F.col("questions"))).alias("jaccard"),
    )
