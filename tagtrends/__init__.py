"""Tag popularity analytics for the data dumps of question-and-answer sites, on Spark.

The package loads staged dump tables (posts, comments, votes, post history, post links, tags,
users, badges), attributes every activity to the tags of the question it belongs to, and
measures each tag's share of a site's activity over fixed time windows. Every job is a
composition of DataFrame operations, so Spark plans, partitions and runs the work.
"""

KINDS = ("q", "a", "c", "v", "ph", "pl")
"""Activity kinds in their fixed order: questions, answers, comments, votes, post history, post links."""

LEVELS = tuple("_".join(KINDS[: i + 1]) for i in range(len(KINDS)))
"""Cumulative levels: running prefixes of the kinds, q, q_a, ..., q_a_c_v_ph_pl."""

__all__ = ["KINDS", "LEVELS"]
