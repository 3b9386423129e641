"""Groups of linked rows: connected components by alternating large stars and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagtrends.llm.tables import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it knows, itself included."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node joins the smallest of its smaller neighbours and hands the others to it."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``): the smallest node of its group for every node of the links (``a``, ``b``).

    Each round is written to shared storage. The rounds end when one changes nothing, which takes about the
    logarithm of a group's width. Links of a node to itself and repeated links do no harm; no links give no rows.
    """
    def written(rows: DataFrame) -> tuple[DataFrame, tuple]:
        rows = saved(rows, "stars")
        return rows, tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, state = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while state[0] and state != before:
        before = state
        links, state = written(_small_star(_large_star(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
