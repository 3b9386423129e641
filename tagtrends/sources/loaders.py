"""Typed loaders: staged rows with times parsed to dates, tag text split and calendar parts added.

Each loader keeps every input row (copies and versions included) and never fails on a malformed
value: a bad time becomes a null date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.functions import parse_day, parse_tags


def _with_days(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: parse_day(c) for c in columns})


def _with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("creation_date"), "quarter": F.quarter("creation_date")})


def load_posts(posts: DataFrame) -> DataFrame:
    """Posts with five dates, the tag list and the year and quarter of creation."""
    df = _with_days(
        posts, ["creation_date", "last_edit_date", "last_activity_date", "closed_date", "community_owned_date"]
    ).withColumn("tags", parse_tags("tags"))
    return _with_calendar(df).select(
        "community", "id", "post_type_id", "parent_id", "accepted_answer_id", "creation_date", "score",
        "view_count", "body", "owner_user_id", "last_editor_user_id", "last_edit_date", "last_activity_date",
        "title", "tags", "answer_count", "comment_count", "favorite_count", "closed_date",
        "community_owned_date", "year", "quarter",
    )


def load_comments(comments: DataFrame) -> DataFrame:
    """Comments with a creation day, year and quarter; text passes byte for byte."""
    df = _with_calendar(_with_days(comments, ["creation_date"]))
    return df.select(
        "community", "id", "post_id", "score", "text", "creation_date", "user_id", "user_display_name",
        "year", "quarter",
    )


def load_votes(votes: DataFrame) -> DataFrame:
    """Votes with a creation day, year and quarter."""
    df = _with_calendar(_with_days(votes, ["creation_date"]))
    return df.select(
        "community", "id", "post_id", "vote_type_id", "user_id", "creation_date", "bounty_amount", "year", "quarter"
    )


def load_post_history(post_history: DataFrame) -> DataFrame:
    """Post history rows (one per changed field) with a creation day, year and quarter."""
    df = _with_calendar(_with_days(post_history, ["creation_date"]))
    return df.select(
        "community", "id", "post_history_type_id", "post_id", "revision_guid", "creation_date", "user_id",
        "text", "comment", "year", "quarter",
    )


def load_post_links(post_links: DataFrame) -> DataFrame:
    """Post links with both ends, the link type, a creation day, year and quarter."""
    df = _with_calendar(_with_days(post_links, ["creation_date"]))
    return df.select(
        "community", "id", "post_id", "related_post_id", "link_type_id", "creation_date", "year", "quarter"
    )


def load_tags(tags: DataFrame) -> DataFrame:
    """The tag dictionaries, unchanged."""
    return tags.select("community", "id", "tag_name", "count", "excerpt_post_id", "wiki_post_id")


def load_users(users: DataFrame) -> DataFrame:
    """Users with parsed creation and last access days."""
    df = _with_days(users, ["creation_date", "last_access_date"])
    return df.select(
        "community", "id", "reputation", "creation_date", "display_name", "last_access_date", "website_url",
        "location", "about_me", "views", "up_votes", "down_votes", "account_id",
    )


def load_badges(badges: DataFrame) -> DataFrame:
    """Badges with a parsed award day; user ids are 64-bit."""
    df = _with_days(badges, ["date"])
    return df.select("community", "id", F.col("user_id").cast("bigint").alias("user_id"), "name", "date", "class",
                     "tag_based")
