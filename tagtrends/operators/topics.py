"""Topics: groups of tags that share more questions with each other than chance would have it.

Tags of a site are linked by the questions that hold both. Topics are found by raising modularity in
rounds over the whole network at once: every tag looks at the topics of its neighbours and moves to the one
that gains most. When no move helps any more, topics become the nodes of a smaller network and the rounds
go on there, until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagtrends.functions import parse_tags
from tagtrends.session import checkpoint_dir

#: Rounds without progress after which a network counts as settled.
PATIENCE = 3


def shared_questions(activity: DataFrame) -> DataFrame:
    """(community, a, b, weight): the number of questions that hold both tags, for every two tags and in both directions."""
    questions = activity.where("kind = 'q' AND tags IS NOT NULL").select("community", "kind", "source_id", "tags", "creation_date").distinct()
    # equal tag lists are counted before they are paired
    lists = questions.groupBy("community", F.array_sort(parse_tags("tags")).alias("names")).agg(F.count(F.lit(1)).alias("n")).where(F.size("names") > 1)
    pairs = lists.select("community", "n", F.explode("names").alias("a"), "names").select("community", "n", "a", F.explode("names").alias("b")).where("a != b")
    return pairs.groupBy("community", "a", "b").agg(F.sum("n").cast("double").alias("weight"))


def _round(nodes: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """``nodes`` with the topic each would be in after one round, and its share of the modularity before it.

    Only half of the nodes may move in a round, chosen by a hash: neighbours that moved at the same time would
    often just change places.
    """
    topics = nodes.groupBy("community", "topic").agg(F.sum("degree").alias("mass"))
    beside = links.join(nodes.select("community", F.col("node").alias("b"), "topic"), ["community", "b"]).select("community", F.col("a").alias("node"), "topic", "weight")
    own = nodes.select("community", "node", "topic", F.lit(0.0).alias("weight"))
    offers = beside.unionByName(own).groupBy("community", "node", "topic").agg(F.sum("weight").alias("weight")).join(topics, ["community", "topic"])
    offers = offers.withColumnRenamed("topic", "offer").join(nodes, ["community", "node"])
    stays = F.col("offer") == F.col("topic")
    expected = F.col("degree") * (F.col("mass") - F.when(stays, F.col("degree")).otherwise(0.0)) / F.col("total")
    gain = F.struct(F.round(F.col("weight") - expected, 9).alias("gain"), stays.alias("stays"), "offer")
    best = offers.groupBy("community", "node", "topic", "degree", "total").agg(
        F.max(gain)["offer"].alias("offer"), F.sum(F.when(stays, (F.col("weight") - F.col("degree") * F.col("mass") / F.col("total")) / F.col("total"))).alias("quality"))
    active = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return best.select("community", "node", "degree", "total", "topic", F.when(active, F.col("offer")).otherwise(F.col("topic")).alias("next"), "quality", (F.col("offer") != F.col("topic")).alias("restless"))


def _settled(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(community, node, degree, total, topic) of the best round, once no node wants to move or progress has stopped."""
    best, best_quality, since, turn = nodes, float("-inf"), 0, 0
    while since < PATIENCE:
        state = _round(nodes, links, turn).checkpoint()
        quality, restless = state.agg(F.sum("quality"), F.sum(F.col("restless").cast("int"))).first()
        since, turn = since + 1, turn + 1
        if quality is not None and quality > best_quality + 1e-6:
            best, best_quality, since = state.drop("next", "quality", "restless"), quality, 0
        if not restless:
            break
        nodes = state.select("community", "node", "degree", "total", F.col("next").alias("topic"))
    return best


def tag_communities(activity: DataFrame) -> DataFrame:
    """(community, tag, topic, topic_tags): the topic of every tag that shares a question with another one.

    A topic is named after its first tag in binary order. ``activity`` has one row per activity, of which the questions count,
    exact copies once. Rows without tags and questions with a single tag link nothing.
    """
    checkpoint_dir(activity.sparkSession)
    links = shared_questions(activity).checkpoint()
    whole = F.sum("degree").over(Window.partitionBy("community"))
    nodes = links.groupBy("community", F.col("a").alias("node")).agg(F.sum("weight").alias("degree")).withColumn("total", whole).withColumn("topic", F.col("node"))
    tags = nodes.select("community", F.col("node").alias("tag"), "topic")
    while True:
        settled = _settled(nodes, links)
        moved = settled.select("community", F.col("node").alias("topic"), F.col("topic").alias("joined"))
        if moved.where("topic != joined").isEmpty():
            break
        tags = tags.join(moved, ["community", "topic"]).select("community", "tag", F.col("joined").alias("topic")).checkpoint()
        for end in ("a", "b"):
            links = links.join(moved.withColumnRenamed("topic", end), ["community", end]).drop(end).withColumnRenamed("joined", end)
        links = links.where("a != b").groupBy("community", "a", "b").agg(F.sum("weight").alias("weight")).checkpoint()
        nodes = settled.groupBy("community", "topic", "total").agg(F.sum("degree").alias("degree")).withColumn("node", F.col("topic"))
    of_topic = Window.partitionBy("community", "topic")
    return tags.select("community", "tag", F.min("tag").over(of_topic).alias("topic"), F.count(F.lit(1)).over(of_topic).alias("topic_tags"))
