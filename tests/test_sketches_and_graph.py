"""Approximate measures stay within their stated error; clusters match a brute-force union-find."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tagtrends.operators import graph, sketches, users
from tagtrends.operators.quantiles import grouped_median
from tagtrends.operators.tag_stats import first_answer_latency
from tagtrends.sources import open_dump
from tests.conftest import data_dir


def _rank_bounds(values, q):
    n = len(values)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1], values[hi - 1]


def test_reputation_quantiles_within_rank_error(spark):
    dump = open_dump(spark, data_dir("sf0.01"))
    approx = {r.community: r for r in sketches.approx_reputation_quantiles(dump.users).collect()}
    exact = {}
    for r in dump.users.select("community", "reputation").collect():
        exact.setdefault(r.community, []).append(r.reputation)
    for site, values in exact.items():
        values.sort()
        row = approx[site]
        assert row.users == len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            lo, hi = _rank_bounds(values, q)
            assert lo <= row[name] <= hi


def test_latency_quantiles_within_rank_error(spark):
    posts = open_dump(spark, data_dir("sf0.01")).posts
    approx = {(r.community, r.tag): r for r in sketches.approx_answer_latency_quantiles(posts).collect()}
    exact = {}
    for r in first_answer_latency(posts).select("community", F.explode("tags").alias("tag"), "hours").collect():
        exact.setdefault((r.community, r.tag), []).append(r.hours)
    assert set(approx) == set(exact)
    for key, values in exact.items():
        values.sort()
        row = approx[key]
        assert row.answered_questions == len(values)
        for q, name in [(0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")]:
            lo, hi = _rank_bounds(values, q)
            assert lo - 1e-9 <= row[name] <= hi + 1e-9


DISTINCT_USERS_SQL = """WITH {cur},
{pt},
ext AS (SELECT p.*, c.owner_user_id FROM post_tags p JOIN current_posts c ON c.community = p.community AND c.id = p.post_id),
active AS (
  SELECT community, unnest(tags) AS tag, year(creation_date) AS year, owner_user_id AS user_id
  FROM ext WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
  UNION ALL
  SELECT c.community, unnest(p.tags), year({day}), c.user_id
  FROM (SELECT DISTINCT * FROM comments) c JOIN post_tags p ON p.community = c.community AND p.post_id = c.post_id
  WHERE c.user_id IS NOT NULL AND {day} IS NOT NULL
)
SELECT community, tag, year, count(DISTINCT user_id) AS users FROM active GROUP BY ALL"""


def test_distinct_users_within_five_percent(spark):
    from tagtrends.operators.popularity_sql import CURRENT_POSTS_CTE, POST_TAGS_CTE, day_sql
    from tests.oracle import duckdb_rows

    root = data_dir("sf0.01")
    dump = open_dump(spark, root)
    approx = {(r.community, r.tag, r.year): r.users_estimate
              for r in sketches.approx_distinct_users_by_tag(dump.posts, dump.comments).collect()}
    sql = DISTINCT_USERS_SQL.format(cur=CURRENT_POSTS_CTE, pt=POST_TAGS_CTE, day=day_sql("c.creation_date"))
    _, rows = duckdb_rows(root, sql)
    exact = {(c, t, y): n for c, t, y, n in rows}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_clusters_match_union_find(spark):
    posts = spark.createDataFrame(
        [("s", i, "2020-01-01T00:00:00.000") for i in range(1, 12)] + [("t", 1, "2020-01-01T00:00:00.000"), ("t", 2, "x")],
        "community string, id long, last_activity_date string",
    )
    links = spark.createDataFrame(
        [("s", 1, 2, 3), ("s", 3, 2, 3), ("s", 4, 5, 3), ("s", 5, 6, 3), ("s", 6, 4, 3), ("s", 7, 8, 1),
         ("s", 9, 99, 3), ("s", 10, 10, 3), ("t", 2, 1, 3), ("t", 2, 1, 3)],
        "community string, post_id long, related_post_id long, link_type_id int",
    )
    got = {(r.community, r.post_id): (r.cluster_id, r.cluster_size) for r in graph.linked_post_clusters(posts, links).collect()}
    expected = {}
    for site in ("s", "t"):
        ids = {r.id for r in posts.where(F.col("community") == site).collect()}
        edges = [(r.post_id, r.related_post_id) for r in links.where((F.col("community") == site) & (F.col("link_type_id") == 3)).collect()
                 if r.post_id in ids and r.related_post_id in ids and r.post_id != r.related_post_id]
        roots = _union_find(edges)
        sizes = {}
        for root in roots.values():
            sizes[root] = sizes.get(root, 0) + 1
        expected.update({(site, n): (root, sizes[root]) for n, root in roots.items()})
    assert got == expected


def test_a_long_chain_is_one_cluster_in_few_rounds(spark, monkeypatch):
    nodes = list(range(1, 3001))
    random.Random(4).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(5000, 5001)], "a long, b long")
    rounds, step = [], graph._toward_smallest
    monkeypatch.setattr(graph, "_toward_smallest", lambda edges: rounds.append(1) or step(edges))
    found = {r.node: r.component for r in graph.connected_components(links).collect()}
    assert found == dict.fromkeys(nodes, 1) | {5000: 5000, 5001: 5000}
    assert len(rounds) <= 2 * len(nodes).bit_length()


def test_medians_do_not_depend_on_partitions(spark):
    values = spark.range(60_000).select((F.col("id") % 3).alias("k"), (F.pmod(F.xxhash64("id"), F.lit(100_000)) / 7.0 - 3000).alias("v"))
    exact = {r.k: (r.n, r.m) for r in values.groupBy("k").agg(F.count("v").alias("n"), F.median("v").alias("m")).collect()}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            got = {r.k: (r.n, r.m) for r in grouped_median(values.repartition(13), ["k"], "v", "n", "m").collect()}
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert got.keys() == exact.keys() and all(got[k][0] == exact[k][0] and math.isclose(got[k][1], exact[k][1]) for k in got)


def test_sessions_split_at_gaps_and_midnight_is_stitched(spark):
    # Made-up writing events of two users.
    posts = spark.createDataFrame(
        [("s", 1, "2020-01-01T23:50:00.000", 7, "2020-01-01T23:50:00.000"),
         ("s", 2, "2020-01-02T00:10:00.000", 7, "2020-01-02T00:10:00.000"),
         ("s", 3, "2020-01-02T01:00:00.000", 7, "2020-01-02T01:00:00.000"),
         ("s", 4, "2020-01-02T01:00:00.000", 8, "2020-01-02T01:00:00.000")],
        "community string, id long, creation_date string, owner_user_id long, last_activity_date string",
    )
    comments = spark.createDataFrame(
        [("s", 1, "2020-01-02T01:30:00.000", 7), ("s", 1, "2020-01-02T01:30:00.000", 7), ("s", 2, "bad", 7)],
        "community string, id long, creation_date string, user_id long",
    )
    rows = sorted((r.user_id, r.events) for r in users.user_sessions(posts, comments).collect())
    assert rows == [(7, 2), (7, 2), (8, 1)]
