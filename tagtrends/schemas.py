"""Declared schemas of the staged dump tables.

Staged tables keep the dump's attribute types; time fields stay raw text and are parsed by the
typed loaders. Tables are read with these schemas, never with inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGED = {
    "posts": _schema(
        ("community", _S), ("id", _L), ("post_type_id", _I), ("accepted_answer_id", _L), ("parent_id", _L),
        ("creation_date", _S), ("score", _I), ("view_count", _I), ("body", _S), ("owner_user_id", _L),
        ("last_editor_user_id", _L), ("last_edit_date", _S), ("last_activity_date", _S), ("title", _S),
        ("tags", _S), ("answer_count", _I), ("comment_count", _I), ("favorite_count", _I),
        ("closed_date", _S), ("community_owned_date", _S),
    ),
    "comments": _schema(
        ("community", _S), ("id", _L), ("post_id", _L), ("score", _I), ("text", _S), ("creation_date", _S),
        ("user_id", _L), ("user_display_name", _S),
    ),
    "votes": _schema(
        ("community", _S), ("id", _L), ("post_id", _L), ("vote_type_id", _I), ("user_id", _L),
        ("creation_date", _S), ("bounty_amount", _I),
    ),
    "post_history": _schema(
        ("community", _S), ("id", _L), ("post_history_type_id", _I), ("post_id", _L), ("revision_guid", _S),
        ("creation_date", _S), ("user_id", _L), ("text", _S), ("comment", _S),
    ),
    "post_links": _schema(
        ("community", _S), ("id", _L), ("creation_date", _S), ("post_id", _L), ("related_post_id", _L),
        ("link_type_id", _I),
    ),
    "users": _schema(
        ("community", _S), ("id", _L), ("reputation", _I), ("creation_date", _S), ("display_name", _S),
        ("last_access_date", _S), ("website_url", _S), ("location", _S), ("about_me", _S), ("views", _L),
        ("up_votes", _L), ("down_votes", _L), ("account_id", _L),
    ),
    "badges": _schema(
        ("community", _S), ("id", _L), ("user_id", _L), ("name", _S), ("date", _S), ("class", _L),
        ("tag_based", _B),
    ),
    "tags": _schema(
        ("community", _S), ("id", _L), ("tag_name", _S), ("count", _L), ("excerpt_post_id", _L),
        ("wiki_post_id", _L),
    ),
}
"""Staged table name -> schema. Every table carries the site name in ``community``."""

TIME_COLUMNS = {
    "posts": ["creation_date", "last_edit_date", "last_activity_date", "closed_date", "community_owned_date"],
    "comments": ["creation_date"],
    "votes": ["creation_date"],
    "post_history": ["creation_date"],
    "post_links": ["creation_date"],
    "users": ["creation_date", "last_access_date"],
    "badges": ["date"],
    "tags": [],
}
"""Raw time-text columns of each staged table."""

DUMP_FILES = {
    "Posts.xml": "posts",
    "Comments.xml": "comments",
    "Votes.xml": "votes",
    "PostHistory.xml": "post_history",
    "PostLinks.xml": "post_links",
    "Tags.xml": "tags",
    "Users.xml": "users",
    "Badges.xml": "badges",
}
"""File names of a site's XML dump and the staged table each one fills."""
