"""Canonical questions: PageRank over the links between a site's questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagtrends.operators.posts import merge_post_versions
from tagtrends.session import checkpoint_dir

#: Links are joined to longer ones as long as no more than this many times their first number come of it.
GROWTH = 4


def question_links(posts: DataFrame, post_links: DataFrame) -> DataFrame:
    """(community, source, target): the links of any type between two different current questions of a site, each once."""
    questions = merge_post_versions(posts.select("community", "id", "last_activity_date", "post_type_id")).where("post_type_id = 1")
    links = post_links.where("post_id != related_post_id").select("community", F.col("post_id").alias("source"), F.col("related_post_id").alias("target")).distinct()
    for end in ("source", "target"):
        links = links.join(questions.select("community", F.col("id").alias(end)), ["community", end], "left_semi")
    return links.select("community", "source", "target")


def _joined_links(links: DataFrame) -> DataFrame:
    """What flows along two of ``links`` in a row."""
    further = links.select("community", F.col("source").alias("target"), F.col("target").alias("end"), F.col("part").alias("rest"))
    both = links.join(further, ["community", "target"]).select("community", "source", F.col("end").alias("target"), (F.col("part") * F.col("rest")).alias("part"))
    return both.groupBy("community", "source", "target").agg(F.sum("part").alias("part"))


def _pairs(links: DataFrame) -> int:
    """How many pairs of links :func:`_joined_links` would join."""
    into, out = links.groupBy("community", F.col("target").alias("id")).agg(F.count(F.lit(1)).alias("n")), links.groupBy("community", F.col("source").alias("id")).agg(F.count(F.lit(1)).alias("m"))
    return into.join(out, ["community", "id"]).agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0


def question_link_rank(posts: DataFrame, post_links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """(community, post_id, inlinks, rank) of every question with a link to or from it; the ranks of a site sum to 1.

    Questions without outgoing links pass their rank on to all questions of the site alike. That and the random jump
    give every question the same amount, so ranks are in proportion to s = 1 + damping * (what s sends along the links),
    and no site-wide sum is needed before the end. Where it pays, links are replaced by what flows along two of
    them, so that each round takes twice as many steps as the one before; links that lead in a circle would else need
    a hundred rounds. The rounds end when one raises no site's sum by more than ``tolerance`` of it.
    """
    checkpoint_dir(posts.sparkSession)
    links = question_links(posts, post_links)
    links = links.withColumn("part", damping / F.count(F.lit(1)).over(Window.partitionBy("community", "source"))).checkpoint()
    ends = F.array(F.struct(F.col("source").alias("post_id"), F.lit(0).alias("in")), F.struct(F.col("target").alias("post_id"), F.lit(1).alias("in")))
    nodes = links.select("community", F.explode(ends).alias("end")).groupBy("community", "end.post_id").agg(F.sum("end.in").alias("inlinks")).checkpoint()
    base = amounts = nodes.select("community", "post_id", F.lit(1.0).alias("amount"))
    most, before = GROWTH * links.count(), {}
    while True:
        sent = links.join(amounts.withColumnRenamed("post_id", "source"), ["community", "source"])
        sent = sent.select("community", F.col("target").alias("post_id"), (F.col("amount") * F.col("part")).alias("amount"))
        amounts = base.unionByName(sent).groupBy("community", "post_id").agg(F.sum("amount").alias("amount")).checkpoint()
        sums = {row["community"]: row["sum"] for row in amounts.groupBy("community").agg(F.sum("amount").alias("sum")).collect()}
        if all(total - before.get(site, 0) <= tolerance * total for site, total in sums.items()):
            break
        before = sums
        if _pairs(links) <= most:
            links, base = _joined_links(links).checkpoint(), amounts
    rank = F.col("amount") / F.sum("amount").over(Window.partitionBy("community"))
    return amounts.join(nodes, ["community", "post_id"]).select("community", "post_id", "inlinks", rank.alias("rank"))
