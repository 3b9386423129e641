"""Clusters of questions joined by duplicate links: connected components by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.operators.posts import merge_post_versions
from tagtrends.session import checkpoint_dir


def duplicate_edges(posts: DataFrame, post_links: DataFrame) -> DataFrame:
    """Undirected duplicate links (type 3) between current posts of the same site, both directions."""
    ids = merge_post_versions(posts.select("community", "id", "last_activity_date")).select("community", "id")
    links = post_links.where(F.col("link_type_id") == 3).select(
        "community", F.col("post_id").alias("a"), F.col("related_post_id").alias("b")
    )
    ok = (
        links.join(ids.withColumnRenamed("id", "a"), ["community", "a"], "left_semi")
        .join(ids.withColumnRenamed("id", "b"), ["community", "b"], "left_semi")
        .where(F.col("a") != F.col("b"))
    )
    both = ok.select("community", F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        ok.select("community", F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return both.distinct()


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it touches (a large star), then each
    node's smaller neighbours and itself to the smallest of them (a small star)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
    return small.select("e.*").where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of the component of every node in undirected links (a, b).

    Nodes may be of any type that can be ordered. Large and small stars alternate until every
    component is a star around its smallest node; the number of rounds grows with the logarithm of the
    component's width. Each round is checkpointed, so a lost executor repeats one round at most.
    """
    checkpoint_dir(edges.sparkSession)
    state = lambda links: tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        edges = _toward_smallest(edges).checkpoint()
        before, now = now, state(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def linked_post_clusters(posts: DataFrame, post_links: DataFrame) -> DataFrame:
    """(community, post_id, cluster_id, cluster_size) for posts in duplicate clusters of two or more."""
    posts_of_site = connected_components(duplicate_edges(posts, post_links).select(F.struct("community", F.col("src").alias("id")).alias("a"), F.struct("community", F.col("dst").alias("id")).alias("b")))
    labels = posts_of_site.select("node.community", F.col("node.id").alias("post_id"), F.col("component.id").alias("cluster_id"))
    sizes = labels.groupBy("community", "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, ["community", "cluster_id"]).select("community", "post_id", "cluster_id", "cluster_size")
