"""Current post versions and the tag lookup that lends question tags to all activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.functions import parse_day, parse_tags, parse_time

_KEY = ("community", "id")


def merge_post_versions(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Upsert staged post rows into the current state: one row per (community, id).

    The current version is the one with the greatest ``last_activity_date`` text (all values share
    one fixed-width format, so text order is time order); exact copies collapse. ``columns`` limits
    the carried columns, so callers that need a few columns never shuffle post bodies.

    Plan: one aggregation keyed on (community, id) whose buffer is the max of a struct led by
    ``last_activity_date``; Spark combines map-side before the shuffle, so copies and versions
    of a post cost one shuffled row per input partition. Ties on the time are copies in
    staged dumps, and the struct order makes the pick deterministic even if they were not.
    """
    keep = list(columns) if columns is not None else list(posts.columns)
    rest = [c for c in keep if c not in (*_KEY, "last_activity_date")]
    latest = F.max(F.struct("last_activity_date", *rest)).alias("_v")
    # Keys are never null in staged posts; stating it keeps every use of the merged posts one
    # identical plan, so Spark computes and shuffles them once however often a job refers to them.
    merged = posts.where(F.col("community").isNotNull() & F.col("id").isNotNull()).groupBy(*_KEY).agg(latest)
    return merged.select(*_KEY, *[F.col(f"_v.{c}").alias(c) for c in keep if c not in _KEY]).select(*keep)


LOOKUP_POST_COLUMNS = ["community", "id", "post_type_id", "parent_id", "creation_date", "last_activity_date", "tags"]
"""Post columns the tag lookup needs; everything else stays in the Parquet files."""


def filter_questions(posts: DataFrame) -> DataFrame:
    """Questions that carry tag text: ``post_type_id = 1`` and non-null ``tags``."""
    return posts.where((F.col("post_type_id") == 1) & F.col("tags").isNotNull())


def filter_answers(posts: DataFrame) -> DataFrame:
    """Answers that name a parent: ``post_type_id = 2`` and non-null ``parent_id``."""
    return posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())


def question_tags(current_posts: DataFrame) -> DataFrame:
    """(community, post_id, tags): each tagged question's distinct tag names."""
    return filter_questions(current_posts).select("community", F.col("id").alias("post_id"), parse_tags("tags").alias("tags"))


def answer_tags(current_posts: DataFrame) -> DataFrame:
    """(community, post_id, tags): each answer with the tags of its question; orphans are absent."""
    parents = question_tags(current_posts).withColumnRenamed("post_id", "parent_id")
    answers = filter_answers(current_posts).select("community", F.col("id").alias("post_id"), "parent_id")
    return answers.join(parents, ["community", "parent_id"], "inner").select("community", "post_id", "tags")


def tagged_posts(current_posts: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Questions and answers with the tags they lend, plus ``extra`` columns of the post itself.

    Columns: community, post_id, is_question, tags, creation_date, created_at (the full creation
    time, ``timestamp_ntz`` in UTC), then ``extra`` and, for answers,
    ``parent_id`` (null for questions). A question is ``post_type_id = 1`` with non-null tag text; an
    answer is ``post_type_id = 2`` whose parent is such a question of the same site and takes that
    question's tags (its own are ignored). Untagged questions, orphan answers and other post types
    are absent. ``creation_date`` is the post's own day, null when its time text is invalid.

    Input must hold one row per (community, id), e.g. the output of :func:`merge_post_versions`.
    """
    extra = list(extra)
    questions = filter_questions(current_posts).select(
        "community",
        F.col("id").alias("post_id"),
        F.lit(True).alias("is_question"),
        parse_tags("tags").alias("tags"),
        parse_day("creation_date").alias("creation_date"),
        parse_time("creation_date").alias("created_at"),
        *extra,
        F.lit(None).cast("bigint").alias("parent_id"),
    )
    answers = filter_answers(current_posts).select(
        "community",
        F.col("id").alias("post_id"),
        "parent_id",
        parse_day("creation_date").alias("creation_date"),
        parse_time("creation_date").alias("created_at"),
        *extra,
    )
    parents = questions.select("community", F.col("post_id").alias("parent_id"), "tags")
    answered = answers.join(parents, ["community", "parent_id"], "inner").select(
        "community", "post_id", F.lit(False).alias("is_question"), "tags", "creation_date", "created_at", *extra, "parent_id"
    )
    return questions.unionByName(answered)


def post_tags(current_posts: DataFrame) -> DataFrame:
    """Tag lookup: (community, post_id, is_question, tags, creation_date), one row per question or answer."""
    return tagged_posts(current_posts).select("community", "post_id", "is_question", "tags", "creation_date")


def current_post_tags(posts: DataFrame) -> DataFrame:
    """:func:`post_tags` over the current versions of staged posts, reading only the needed columns."""
    return post_tags(merge_post_versions(posts.select(*LOOKUP_POST_COLUMNS)))


def current_tagged_posts(posts: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """:func:`tagged_posts` over current versions; reads the lookup columns plus ``extra`` only."""
    cols = list(dict.fromkeys([*LOOKUP_POST_COLUMNS, *extra]))
    return tagged_posts(merge_post_versions(posts.select(*cols)), extra)
