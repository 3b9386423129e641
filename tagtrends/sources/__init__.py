"""Readers: staged dump tables, typed loaders, raw XML dump lines and written results."""

from tagtrends.sources.staged import Dump, open_dump, read_staged_table
from tagtrends.sources.loaders import (
    load_badges,
    load_comments,
    load_post_history,
    load_post_links,
    load_posts,
    load_tags,
    load_users,
    load_votes,
)

__all__ = [
    "Dump",
    "open_dump",
    "read_staged_table",
    "load_posts",
    "load_comments",
    "load_votes",
    "load_post_history",
    "load_post_links",
    "load_tags",
    "load_users",
    "load_badges",
]
