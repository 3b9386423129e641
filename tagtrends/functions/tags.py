"""Parsing of a question's raw tag text, such as ``<python><apache-spark>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_tags(text: Column | str) -> Column:
    """Raw tag text -> list of distinct names in first-seen order.

    One leading ``<`` and one trailing ``>`` are removed and the rest is split on ``><``.
    Case and blanks are kept; ``""`` and ``<>`` give ``[""]``, text in another format such as
    ``|a|b|`` stays one name, and null stays null.
    """
    t = F.col(text) if isinstance(text, str) else text
    head = F.when(t.startswith("<"), F.substring(t, F.lit(2), F.length(t))).otherwise(t)
    body = F.when(head.endswith(">"), F.substring(head, F.lit(1), F.length(head) - 1)).otherwise(head)
    return F.array_distinct(F.split(body, "><", -1))
