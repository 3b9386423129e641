"""Popularity with tag synonyms folded into the tag they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagtrends.operators.activity import tagged_day_counts
from tagtrends.operators.popularity import RESULT_COLUMNS, daily_counts_from_tagged, dictionary, interval_tag_counts, with_totals_and_shares
from tagtrends.operators.posts import current_post_tags
from tagtrends.operators.windows import parse_date, parse_interval
from tagtrends.session import checkpoint_dir


def final_names(synonyms: DataFrame) -> DataFrame:
    """(community, tag, name): the name at the end of each synonym's chain.

    Every round doubles the steps a name has taken, so a chain of n names needs log2(n) rounds. What has not
    ended after more steps than there are synonyms runs in a circle; such names are left out.
    """
    checkpoint_dir(synonyms.sparkSession)
    steps = synonyms.select("community", F.col("source_tag_name").alias("tag"), F.col("target_tag_name").alias("name")).distinct().checkpoint()
    for _ in range(steps.count().bit_length()):
        further = steps.select("community", F.col("tag").alias("name"), F.col("name").alias("next"))
        steps = steps.join(further, ["community", "name"], "left").select("community", "tag", F.coalesce("next", "name").alias("name")).checkpoint()
    first = synonyms.select("community", F.col("source_tag_name").alias("name")).distinct()
    return steps.join(first, ["community", "name"], "left_anti").select("community", "tag", "name")


def folded(named: DataFrame, names: DataFrame) -> DataFrame:
    """Rows (community, tag, ...) with each tag replaced by its final name."""
    others = [c for c in named.columns if c not in ("community", "tag")]
    return named.join(names, ["community", "tag"], "left").select("community", F.coalesce("name", "tag").alias("tag"), *others)


def synonym_popularity(dump, synonyms: DataFrame, start: str, end: str, interval: str, day_rule: str = "any_kind") -> DataFrame:
    """Every site's relative popularity (community, RESULT_COLUMNS), with post tags and dictionaries folded alike."""
    first, last, names = parse_date(start), parse_date(end), final_names(synonyms)
    lookup = current_post_tags(dump.posts)
    tags = folded(lookup.select("community", "post_id", F.explode("tags").alias("tag")), names).groupBy("community", "post_id").agg(F.collect_set("tag").alias("tags"))
    lookup = lookup.drop("tags").join(tags, ["community", "post_id"])
    tagged = tagged_day_counts(lookup, dump.comments, dump.votes, dump.post_history, dump.post_links, first, last)
    counts = interval_tag_counts(
        daily_counts_from_tagged(tagged, day_rule), folded(dictionary(dump.tags), names).distinct(), parse_interval(interval), first, last
    )
    return with_totals_and_shares(counts).select("community", *RESULT_COLUMNS)
