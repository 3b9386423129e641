"""Sets of tags that often label the same questions, of any size (FP-growth)."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, functions as F

from tagtrends.operators.popularity_sql import CURRENT_POSTS_CTE, POST_TAGS_CTE
from tagtrends.operators.posts import current_tagged_posts
from tagtrends.session import checkpoint_dir


def frequent_tag_sets(posts: DataFrame, least: int = 3) -> DataFrame:
    """(community, tags, n_tags, questions, lift, closed): every set of two or more tags that ``least`` or more of a site's questions hold.

    ``tags`` is in binary order. ``lift`` says how many times more questions hold the whole set than if its tags were spread over the
    site's tagged questions independently of each other. A set is ``closed`` if no larger one has as many questions; the others tell
    nothing that a larger one does not. Posts count in their current version, a tag once per question. The names of frequent tags pass through Spark's
    driver, which their dictionaries bound.
    """
    checkpoint_dir(posts.sparkSession)
    questions = current_tagged_posts(posts).where("is_question")
    # a name belongs to its site, so no set crosses sites
    names = F.transform("tags", lambda tag: F.struct("community", tag.alias("tag")))
    baskets = questions.select("community", names.alias("items")).checkpoint()
    sites = baskets.groupBy("community").agg(F.count(F.lit(1)).alias("all"))
    # half a question less, or rounding could exclude sets that just reach the limit
    share = min(1.0, (least - 0.5) / max(baskets.count(), 1))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets.where(F.col("freq") >= least)
    found = found.select(F.col("items")[0]["community"].alias("community"), F.array_sort("items.tag").alias("tags"), F.col("freq").alias("questions")).checkpoint()

    sets, key = found.where(F.size("tags") > 1), ["community", "tags"]
    single = found.where(F.size("tags") == 1).select("community", F.col("tags")[0].alias("tag"), F.col("questions").alias("alone")).join(sites, "community")
    chance = sets.select(*key, F.explode("tags").alias("tag")).join(single, ["community", "tag"]).groupBy(*key).agg((F.product(F.col("alone") / F.col("all")) * F.max("all")).alias("expected"))
    smaller = sets.where(F.size("tags") > 2).select("community", F.explode(F.transform("tags", lambda tag: F.array_remove("tags", tag))).alias("tags"), "questions")
    matched = smaller.distinct().withColumn("closed", F.lit(False))
    return sets.join(chance, key).join(matched, [*key, "questions"], "left").select(
        *key, F.size("tags").alias("n_tags"), "questions", (F.col("questions") / F.col("expected")).alias("lift"), F.coalesce("closed", F.lit(True)).alias("closed"))


FREQUENT_TAG_SETS_SQL = f"""WITH RECURSIVE {CURRENT_POSTS_CTE},
{POST_TAGS_CTE},
labelled AS (SELECT community, post_id, list_sort(tags) AS names FROM post_tags WHERE is_question),
-- every set of names of every question, grown by names that follow its last one
held AS (
  SELECT community, post_id, names, [n.name] AS tags FROM labelled, unnest(names) AS n(name)
  UNION ALL
  SELECT community, post_id, names, list_append(tags, n.name) FROM held, unnest(names) AS n(name) WHERE n.name > tags[-1]
),
sets AS (SELECT community, tags, count(*) AS questions FROM held GROUP BY ALL HAVING count(*) >= 3),
sites AS (SELECT community, count(*) AS total FROM labelled GROUP BY ALL),
members AS (SELECT community, tags, questions, unnest(tags) AS tag FROM sets WHERE len(tags) > 1),
chance AS (
  SELECT m.community, m.tags, m.questions, any_value(t.total) * product(s.questions / t.total) AS expected
  FROM members m JOIN sets s ON s.community = m.community AND s.tags = [m.tag] JOIN sites t ON t.community = m.community GROUP BY ALL
)
SELECT community, tags, CAST(len(tags) AS INTEGER) AS n_tags, questions, questions / expected AS lift,
  NOT EXISTS (SELECT 1 FROM sets l WHERE l.community = c.community AND l.questions = c.questions AND len(l.tags) > len(c.tags) AND list_has_all(l.tags, c.tags)) AS closed
FROM chance c"""
