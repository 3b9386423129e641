"""Retagging, synonyms and retention on small made-up sites, and their laws on the samples."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagtrends.functions import INTERVAL_COUNT_COLUMNS, SHARE_COLUMNS
from tagtrends.operators.synonyms import final_names, synonym_popularity
from tagtrends.plans import catalog
from tagtrends.schemas import STAGED
from tagtrends.sources.staged import Dump
from tests.conftest import data_dir


def make_dump(spark, **tables) -> Dump:
    """A dump from rows given as dicts; absent columns are null and the site is "s" unless named."""
    frames = {name: spark.createDataFrame([{"community": "s"} | row for row in tables.get(name, [])], schema) for name, schema in STAGED.items()}
    return Dump.of(**frames)


def day(text: str) -> str:
    return f"{text}T10:00:00.000"


@pytest.fixture(scope="module")
def site(spark):
    posts = [
        dict(id=1, post_type_id=1, tags="<new>", creation_date=day("2020-01-05"), last_activity_date="x", owner_user_id=1),
        dict(id=2, post_type_id=2, parent_id=1, creation_date=day("2020-06-01"), last_activity_date="x", owner_user_id=2),
        dict(id=3, post_type_id=1, tags="<js><javascript>", creation_date=day("2021-01-05"), last_activity_date="x", owner_user_id=1),
    ]
    history = [
        dict(id=1, post_id=1, post_history_type_id=3, revision_guid="a", text="<old>", creation_date=day("2020-02-01")),
        dict(id=2, post_id=1, post_history_type_id=6, revision_guid="b", text="<older>", creation_date=day("2020-02-01")),
        dict(id=3, post_id=1, post_history_type_id=6, revision_guid="c", text="<new>", creation_date=day("2021-01-01")),
    ]
    comments = [dict(id=i, post_id=2, score=0, text="c", creation_date=day(d), user_id=u) for i, (d, u) in enumerate([("2020-12-31", 2), ("2021-01-01", 2), ("2022-05-05", 1)])]
    tags = [dict(id=i, tag_name=name, count=1) for i, name in enumerate(["new", "js", "javascript", "ecma"])]
    return make_dump(spark, posts=posts, post_history=history, comments=comments, tags=tags)


def test_held_tags_follow_the_revisions(site):
    from tagtrends.operators.retagging import retagging_effect

    rows = {(r.year, r.tag): (r.held_activity, r.current_activity) for r in retagging_effect(site).collect()}
    # in 2020 a question, an answer, a comment and two revisions; the first revision with the greatest id counts before it too
    assert rows == {(2020, "older"): (5, 0), (2020, "new"): (0, 5), (2021, "new"): (2, 2), (2022, "new"): (1, 1), (2021, "js"): (1, 1), (2021, "javascript"): (1, 1)}


def test_current_activity_is_the_tag_activity(spark):
    root = data_dir("sf0.001")
    now = catalog.retagging_effect(spark, root).where("current_activity > 0").select("community", "year", "tag", "current_activity")
    all_rows = catalog.tag_activity(spark, root).groupBy("community", F.year("creation_date").alias("year"), "tag").count()
    assert now.count() > 100 and now.exceptAll(all_rows).count() == all_rows.exceptAll(now).count() == 0


def test_synonym_chains_and_circles(spark):
    links = [("s", f"t{i}", f"t{i + 1}") for i in range(40)] + [("s", "a", "b"), ("s", "b", "a"), ("s", "into", "a"), ("s", "self", "self"), ("u", "a", "z")]
    table = spark.createDataFrame(links * 2, "community string, source_tag_name string, target_tag_name string")
    names = {(r.community, r.tag): r.name for r in final_names(table).collect()}
    assert names == {("s", f"t{i}"): "t40" for i in range(40)} | {("u", "a"): "z"}


def test_synonyms_count_once_per_post(spark, site):
    table = spark.createDataFrame([("s", "js", "javascript"), ("s", "ecma", "js")], "community string, source_tag_name string, target_tag_name string")
    rows = synonym_popularity(site, table, "2021-01-01", "2021-02-20", "56 days").collect()
    assert {r.tag for r in rows} == {"new", "javascript"}
    counted = {r.tag: [r[c] for c in INTERVAL_COUNT_COLUMNS] for r in rows if r[INTERVAL_COUNT_COLUMNS[0]] is not None}
    assert counted == {"javascript": [1, 0, 0, 0, 0, 0], "new": [0, 0, 1, 0, 1, 0]}
    assert {r.tag: r[SHARE_COLUMNS[-1]] for r in rows if r.tag in counted and r[SHARE_COLUMNS[-1]]} == {"javascript": 1 / 3, "new": 2 / 3}


def test_without_synonyms_the_result_is_the_flagship(spark):
    root = data_dir("sf0.01")
    none = spark.read.parquet(f"{root}/tag_synonyms.parquet").limit(0)
    cfg = catalog.STANDARD
    got = synonym_popularity(catalog.open_dump(spark, root).for_site(cfg.site), none, cfg.start, cfg.end, cfg.interval).drop("community")
    expected = catalog.relative_popularity_any_kind(spark, root)
    assert expected.where(F.col(SHARE_COLUMNS[-1]) > 0).count() > 0
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_retention_counts_people(spark):
    root = data_dir("sf0.001")
    dump = catalog.open_dump(spark, root)
    lookup = {(r.community, r.post_id): r for r in catalog.current_post_tags(dump.posts).collect()}
    owner = {(r.community, r.id): r.owner_user_id for r in catalog.merge_post_versions(spark, root).collect()}
    known = {(r.community, r.tag_name) for r in dump.tags.collect()}
    written = [(c, lookup[c, p].tags, owner[c, p], lookup[c, p].creation_date) for c, p in lookup]
    comments = catalog.load_comments(spark, root).select("community", "post_id", "user_id", F.col("creation_date").alias("day"))
    written += [(r.community, lookup[r.community, r.post_id].tags, r.user_id, r.day) for r in comments.collect() if (r.community, r.post_id) in lookup]
    years = defaultdict(set)
    for community, tags, user, when in written:
        for tag in tags or []:
            if user is not None and when is not None and (community, tag) in known:
                years[community, tag, user].add(when.year)
    active = defaultdict(int)
    for (community, tag, _), own in years.items():
        for year in own:
            active[community, tag, min(own), year] += 1
    rows = {(r.community, r.tag, r.cohort_year, r.year): (r.active_users, r.cohort_users, r.retention) for r in catalog.tag_contributor_retention(spark, root).collect()}
    assert rows == {k: (n, active[k[0], k[1], k[2], k[2]], n / active[k[0], k[1], k[2], k[2]]) for k, n in active.items()}
