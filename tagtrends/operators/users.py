"""User-level analyses: top answerers per tag, per-user tag activity and writing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.functions import parse_day, parse_time
from tagtrends.operators.popularity_sql import CURRENT_POSTS_CTE, POST_TAGS_CTE, day_sql
from tagtrends.operators.posts import current_tagged_posts, merge_post_versions


def top_answerers_by_tag(posts: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Per (site, tag), the ``k`` users with most lookup answers in the tag (ties by user id).

    The rank filter plans as a window group limit, which keeps only the top rows per tag on the
    map side before the shuffle, so a tag with many answerers does not move them all.
    """
    answers = current_tagged_posts(posts, ["owner_user_id"]).where(
        ~F.col("is_question") & F.col("owner_user_id").isNotNull()
    )
    per_user = (
        answers.select("community", F.explode("tags").alias("tag"), F.col("owner_user_id").alias("user_id"))
        .groupBy("community", "tag", "user_id")
        .agg(F.count(F.lit(1)).alias("answers"))
    )
    order = Window.partitionBy("community", "tag").orderBy(F.col("answers").desc(), F.col("user_id").asc())
    top = per_user.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = users.select("community", F.col("id").alias("user_id"), "display_name").dropDuplicates(["community", "user_id"])
    return top.join(names, ["community", "user_id"], "left").select(
        "community", "tag", "rank", "user_id", "answers", "display_name"
    )


def user_tag_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per (site, user, tag): owned questions, owned answers and distinct comments on tagged posts."""
    lookup = current_tagged_posts(posts, ["owner_user_id"])
    owned = lookup.where(F.col("owner_user_id").isNotNull()).select(
        "community",
        F.col("owner_user_id").alias("user_id"),
        F.explode("tags").alias("tag"),
        F.when(F.col("is_question"), 1).otherwise(0).alias("q"),
        F.when(F.col("is_question"), 0).otherwise(1).alias("a"),
        F.lit(0).alias("c"),
    )
    per_post = (
        comments.where(F.col("user_id").isNotNull())
        .select("community", "id", "post_id", "user_id")
        .distinct()
        .groupBy("community", "post_id", "user_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    commented = per_post.join(lookup.select("community", "post_id", "tags"), ["community", "post_id"], "inner").select(
        "community", "user_id", F.explode("tags").alias("tag"), F.lit(0).alias("q"), F.lit(0).alias("a"), "c"
    )
    out = owned.unionByName(commented).groupBy("community", "user_id", "tag").agg(
        F.sum("q").cast("bigint").alias("questions"),
        F.sum("a").cast("bigint").alias("answers"),
        F.sum("c").cast("bigint").alias("comments"),
    )
    return out.where((F.col("questions") + F.col("answers") + F.col("comments")) > 0)


def writing_events(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(community, user_id, t): current posts by their owner and distinct comments by their author,
    with a valid time (``timestamp_ntz``, UTC)."""
    current = merge_post_versions(posts.select("community", "id", "last_activity_date", "owner_user_id", "creation_date"))
    post_events = current.select(
        "community", F.col("owner_user_id").alias("user_id"), parse_time("creation_date").alias("t")
    )
    comment_events = (
        comments.select("community", "id", "user_id", "creation_date")
        .distinct()
        .select("community", "user_id", parse_time("creation_date").alias("t"))
    )
    return post_events.unionByName(comment_events).where(F.col("user_id").isNotNull() & F.col("t").isNotNull())


def user_sessions(posts: DataFrame, comments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's writing: maximal runs of events at most ``gap_minutes`` apart.

    Two levels keep a prolific user from landing in one task. Events are first sessionised
    within (site, user, day), a partition bounded by one day of one user's writing. Only a day's
    first and last session can continue into a neighbouring day, so the stitching window sees at
    most two rows per user and active day, bounded by days rather than by events; the sessions in
    between are final as they are.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    events = writing_events(posts, comments).withColumn("_day", F.col("t").cast("date"))
    in_day = Window.partitionBy("community", "user_id", "_day").orderBy("t")
    marked = events.withColumn("_prev", F.lag("t").over(in_day)).withColumn(
        "_new",
        F.when(F.col("_prev").isNull() | (F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("t")) > gap), 1)
        .otherwise(0),
    )
    numbered = marked.withColumn("_sid", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    day_sessions = numbered.groupBy("community", "user_id", "_day", "_sid").agg(
        F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("n")
    )
    per_day = Window.partitionBy("community", "user_id", "_day")
    edged = day_sessions.withColumn("_edge", (F.col("_sid") == 1) | (F.col("_sid") == F.max("_sid").over(per_day)))
    inner = edged.where(~F.col("_edge")).select("community", "user_id", F.col("s").alias("_start"),
                                                F.col("e").alias("_end"), F.col("n").cast("bigint").alias("events"))

    by_user = Window.partitionBy("community", "user_id").orderBy("s")
    edges = edged.where(F.col("_edge"))
    stitched = edges.withColumn("_prev_end", F.lag("e").over(by_user)).withColumn(
        "_new",
        F.when(F.col("_prev_end").isNull() | (F.timestamp_diff("MICROSECOND", F.col("_prev_end"), F.col("s")) > gap), 1)
        .otherwise(0),
    )
    grouped = stitched.withColumn("_gid", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
    joined = grouped.groupBy("community", "user_id", "_gid").agg(
        F.min("s").alias("_start"), F.max("e").alias("_end"), F.sum("n").cast("bigint").alias("events")
    ).drop("_gid")
    sessions = joined.unionByName(inner)
    return sessions.select(
        "community",
        "user_id",
        _as_instant(F.col("_start")).alias("session_start"),
        _as_instant(F.col("_end")).alias("session_end"),
        "events",
    )


def _as_instant(ntz):
    """UTC wall-clock ``timestamp_ntz`` -> ``timestamp`` instant, independent of the session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz))


def tag_writing(posts: DataFrame, comments: DataFrame, tags: DataFrame) -> DataFrame:
    """(community, tag, user_id, year, n): how many posts and comments a user wrote in a dictionary tag in a year."""
    own = current_tagged_posts(posts, ["owner_user_id"])
    written = own.select("community", "tags", F.col("owner_user_id").alias("user_id"), F.year("creation_date").alias("year"), F.lit(1).cast("bigint").alias("n"))
    said = comments.select("community", "id", "post_id", "user_id", F.year(parse_day("creation_date")).alias("year")).distinct()
    said = said.groupBy("community", "post_id", "user_id", "year").agg(F.count(F.lit(1)).alias("n"))
    said = said.join(own.select("community", "post_id", "tags"), ["community", "post_id"]).select("community", "tags", "user_id", "year", "n")
    named = written.unionByName(said).dropna(subset=["user_id", "year"]).select("community", F.explode("tags").alias("tag"), "user_id", "year", "n")
    known = tags.select("community", F.col("tag_name").alias("tag")).distinct()
    return named.groupBy("community", "tag", "user_id", "year").agg(F.sum("n").alias("n")).join(known, ["community", "tag"], "left_semi")


def tag_contributor_flow(posts: DataFrame, comments: DataFrame, tags: DataFrame) -> DataFrame:
    """(community, year, from_tag, to_tag, users, from_users, share): where a tag's people write in the year after.

    A user's main tag in a year is the one they wrote most in (ties: the first name). ``from_users`` also counts users who
    wrote nothing in the year after, so the shares of a tag add up to less than 1 by those it lost.
    """
    main = tag_writing(posts, comments, tags).groupBy("community", "user_id", "year").agg(F.min(F.struct((-F.col("n")).alias("less"), "tag"))["tag"].alias("from_tag"))
    after = main.select("community", "user_id", (F.col("year") - 1).alias("year"), F.col("from_tag").alias("to_tag"))
    moves = main.join(after, ["community", "user_id", "year"], "left").groupBy("community", "year", "from_tag", "to_tag").agg(F.count(F.lit(1)).alias("users"))
    whole = moves.withColumn("from_users", F.sum("users").over(Window.partitionBy("community", "year", "from_tag"))).where("to_tag IS NOT NULL")
    return whole.withColumn("share", F.col("users") / F.col("from_users"))


def tag_contributor_retention(posts: DataFrame, comments: DataFrame, tags: DataFrame) -> DataFrame:
    """(community, tag, cohort_year, year, active_users, cohort_users, retention) of the users who write in a tag.

    A user belongs to the cohort of the year of their first post or comment in the tag. Each user is reduced to
    the years they wrote in before anything is counted.
    """
    years = tag_writing(posts, comments, tags).groupBy("community", "tag", "user_id").agg(F.collect_set("year").alias("years"))
    counted = years.select("community", "tag", F.array_min("years").alias("cohort_year"), F.explode("years").alias("year")).groupBy(
        "community", "tag", "cohort_year", "year").agg(F.count(F.lit(1)).alias("active_users"))
    whole = F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("active_users"))).over(Window.partitionBy("community", "tag", "cohort_year"))
    return counted.withColumn("cohort_users", whole).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


TAG_CONTRIBUTOR_FLOW_SQL = f"""WITH {CURRENT_POSTS_CTE},
{POST_TAGS_CTE},
writing AS (
  SELECT p.community, c.owner_user_id AS user_id, year(p.creation_date) AS year, p.tags
  FROM post_tags p JOIN current_posts c ON p.community = c.community AND p.post_id = c.id
  UNION ALL
  SELECT p.community, c.user_id, year({day_sql('c.creation_date')}), p.tags
  FROM (SELECT DISTINCT * FROM comments) c JOIN post_tags p ON p.community = c.community AND p.post_id = c.post_id
),
named AS (SELECT community, user_id, year, unnest(tags) AS tag FROM writing WHERE user_id IS NOT NULL AND year IS NOT NULL),
counts AS (
  SELECT community, user_id, year, tag, count(*) AS n FROM named n
  WHERE EXISTS (SELECT 1 FROM tags t WHERE t.community = n.community AND t.tag_name = n.tag) GROUP BY ALL
),
main AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY community, user_id, year ORDER BY n DESC, tag) AS r FROM counts) WHERE r = 1),
whole AS (SELECT community, year, tag, count(*) AS from_users FROM main GROUP BY ALL)
SELECT a.community, CAST(a.year AS INTEGER) AS year, a.tag AS from_tag, b.tag AS to_tag, count(*) AS users, any_value(w.from_users) AS from_users, count(*) / any_value(w.from_users) AS share
FROM main a JOIN main b ON a.community = b.community AND a.user_id = b.user_id AND b.year = a.year + 1
JOIN whole w ON w.community = a.community AND w.year = a.year AND w.tag = a.tag GROUP BY a.community, a.year, a.tag, b.tag"""
