"""Ranks of linked questions and topics of tags, on small networks made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tagtrends.operators import linkrank
from tagtrends.operators.linkrank import question_link_rank
from tagtrends.operators.tagsets import frequent_tag_sets
from tagtrends.operators.topics import tag_communities


def expected_ranks(edges: set[tuple[int, int]]) -> dict[int, float]:
    """PageRank by plain iteration over the whole matrix."""
    ids = sorted({i for edge in edges for i in edge})
    flow = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        flow[ids.index(b), ids.index(a)] = 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / len(ids))
    rank = np.full(len(ids), 1 / len(ids))
    for _ in range(400):
        rank = 0.15 / len(ids) + 0.85 * flow @ rank
    return dict(zip(ids, rank))


@pytest.mark.parametrize("growth", [4, 0])
def test_link_rank_equals_plain_iteration(spark, monkeypatch, growth):
    monkeypatch.setattr(linkrank, "GROWTH", growth)
    # a circle with a tail, a hub, a repeated link, one to itself, one to an answer and one across to a missing post
    links = {"a": [(1, 2), (2, 3), (3, 1), (3, 4), (3, 4), (5, 4), (6, 4), (4, 4), (4, 9), (4, 77)], "b": [(1, 2)], "c": []}
    rows = [(site, i, 2 if i == 9 else 1, "2020-01-01T00:00:00.000") for site in links for i in range(1, 10)]
    posts = spark.createDataFrame(rows, "community string, id long, post_type_id int, last_activity_date string")
    post_links = spark.createDataFrame([(site, a, b) for site, pairs in links.items() for a, b in pairs], "community string, post_id long, related_post_id long")
    got = {(r.community, r.post_id): r for r in question_link_rank(posts, post_links).collect()}
    kept = {"a": {(1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (6, 4)}, "b": {(1, 2)}}
    want = {(site, i): rank for site, edges in kept.items() for i, rank in expected_ranks(edges).items()}
    assert got.keys() == want.keys()
    for key, rank in want.items():
        assert abs(got[key]["rank"] - rank) < 1e-7
    assert got["a", 4].inlinks == 3 and got["a", 5].inlinks == 0


def test_no_links_have_no_ranks(spark):
    posts = spark.createDataFrame([("a", 1, 1, "2020-01-01T00:00:00.000")], "community string, id long, post_type_id int, last_activity_date string")
    assert question_link_rank(posts, spark.createDataFrame([], "community string, post_id long, related_post_id long")).count() == 0


def test_tags_that_share_questions_form_topics(spark):
    clique = lambda names: [f"<{a}><{b}>" for i, a in enumerate(names) for b in names[i + 1 :]] * 3
    tags = clique("abcde") + clique("vwxyz") + ["<e><v>", "<lone>", None, "<>", "<a><a>"]
    rows = [("one", "q", i, t, None) for i, t in enumerate(tags)] + [("two", "q", i, t, None) for i, t in enumerate(["<b><c>", "<b><c>"])] + [("one", "a", 1, "<a><z>", None)]
    schema = "community string, kind string, source_id long, tags string, creation_date string"
    found = tag_communities(spark.createDataFrame(rows + rows[:3], schema)).collect()
    topics = {(r.community, r.tag): (r.topic, r.topic_tags) for r in found}
    assert topics == {("one", t): ("a", 5) for t in "abcde"} | {("one", t): ("v", 5) for t in "vwxyz"} | {("two", t): ("b", 2) for t in "bc"}
    assert tag_communities(spark.createDataFrame([], schema)).count() == 0


def test_tag_sets_of_any_size(spark):
    schema = "community string, id long, post_type_id int, parent_id long, tags string, creation_date string, last_activity_date string"
    lists = {"a": ["<x><y><z>"] * 3 + ["<z><y>", "<x>", "<x><x>", None, "<>"], "b": ["<x><y>"] * 2}
    rows = [(site, i, 1, None, tags, "2020-01-01T00:00:00.000", "2020-01-01T00:00:00.000") for site, some in lists.items() for i, tags in enumerate(some)]
    found = {(r.community, *r.tags): r for r in frequent_tag_sets(spark.createDataFrame(rows + rows[:3], schema)).collect()}
    assert {key: (r.n_tags, r.questions, r.closed) for key, r in found.items()} == {
        ("a", "x", "y"): (2, 3, False), ("a", "x", "z"): (2, 3, False), ("a", "y", "z"): (2, 4, True), ("a", "x", "y", "z"): (3, 3, True)}
    # of seven questions with a list, an empty one included, five hold x, four y and four z
    assert abs(found["a", "y", "z"].lift - 4 / (7 * 4 / 7 * 4 / 7)) < 1e-9 and abs(found["a", "x", "y", "z"].lift - 3 / (7 * 5 / 7 * 4 / 7 * 4 / 7)) < 1e-9
    assert frequent_tag_sets(spark.createDataFrame([], schema)).count() == 0
