"""Streaming daily counts and post upserts equal the batch results whatever the arrival order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tagtrends.operators.popularity import network_relative_popularity
from tagtrends.schemas import STAGED
from tagtrends.sources.staged import Dump
from tagtrends.streaming.jobs import (
    daily_tag_counts,
    read_current_posts,
    compact_posts,
    read_daily_tag_counts,
    read_relative_popularity,
    start_daily_tag_counts,
    start_post_merge,
    start_relative_popularity,
)
from tagtrends.streaming.sessions import read_user_sessions, start_user_sessions
from tests.oracle import rows_of

# Made-up rows. Arrival 1: a comment on a post that is not there yet, and a question.
# Arrival 2: the commented post (tagged <a>), a later version of question 1 moving it from <a> to <b>,
# and a late vote dated years earlier on question 1.
POSTS_1 = [("s", 1, 1, None, None, "2020-01-05T10:00:00.000", "2020-01-05T10:00:00.000", "<a>")]
POSTS_2 = [
    ("s", 2, 1, None, None, "2020-02-01T10:00:00.000", "2020-02-01T10:00:00.000", "<a>"),
    ("s", 1, 1, None, None, "2020-01-05T10:00:00.000", "2020-03-01T10:00:00.000", "<b>"),
    ("s", 3, 2, None, 1, "2020-01-06T10:00:00.000", "2020-01-06T10:00:00.000", None),
]
COMMENTS_1 = [("s", 10, 2, "2020-02-02T10:00:00.000"), ("s", 11, 1, "2020-01-07T10:00:00.000")]
VOTES_2 = [("s", 20, 1, "2017-05-05T00:00:00.000"), ("s", 21, 3, "2020-01-06T00:00:00.000")]


def _frame(spark, table, rows, cols):
    schema = STAGED[table]
    names = [f.name for f in schema.fields]
    full = [tuple(dict(zip(cols, r)).get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


POST_COLS = ["community", "id", "post_type_id", "accepted_answer_id", "parent_id", "creation_date", "last_activity_date", "tags"]
PTR_COLS = ["community", "id", "post_id", "creation_date"]


def _arrive(spark, root, part):
    data = {
        1: {"posts": POSTS_1, "comments": COMMENTS_1, "votes": []},
        2: {"posts": POSTS_2, "comments": [], "votes": VOTES_2},
    }[part]
    for table in ("posts", "comments", "votes", "post_history", "post_links"):
        rows = data.get(table, [])
        cols = POST_COLS if table == "posts" else PTR_COLS
        _frame(spark, table, rows, cols).coalesce(1).write.mode("append").parquet(os.path.join(root, "in", table))


def test_streamed_daily_counts_equal_batch(spark, scratch):
    sources = {t: os.path.join(scratch, "in", t) for t in ("posts", "comments", "votes", "post_history", "post_links")}

    def run():
        start_daily_tag_counts(spark, sources, f"{scratch}/state", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()

    _arrive(spark, scratch, 1)
    run()
    _arrive(spark, scratch, 2)
    run()
    got = rows_of(read_daily_tag_counts(spark, f"{scratch}/out"))
    batch = Dump({t: (lambda t=t: spark.read.parquet(sources[t])) for t in sources})
    want = rows_of(daily_tag_counts(batch))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    by_key = {(r[1].isoformat(), r[2]): r[3:] for r in got}
    assert ("2020-01-05", "a") not in by_key and by_key[("2020-01-05", "b")][0] == 1
    assert by_key[("2017-05-05", "b")][3] == 1, "a late vote counts on its own day under the new tags"
    assert by_key[("2020-02-02", "a")][2] == 1, "a comment that came before its post is counted"


def test_streamed_post_upsert_keeps_latest_version(spark, scratch):
    src = os.path.join(scratch, "in", "posts")
    _frame(spark, "posts", POSTS_2, POST_COLS).coalesce(1).write.parquet(src)
    start_post_merge(spark, src, f"{scratch}/current", f"{scratch}/ckpt").awaitTermination()
    _frame(spark, "posts", POSTS_1, POST_COLS).coalesce(1).write.mode("append").parquet(src)
    start_post_merge(spark, src, f"{scratch}/current", f"{scratch}/ckpt").awaitTermination()
    rows = {r.id: r for r in read_current_posts(spark, f"{scratch}/current").collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].tags == "<b>", "an older version arriving late changes nothing"
    compact_posts(spark, f"{scratch}/current", f"{scratch}/compact")
    assert spark.read.parquet(f"{scratch}/compact").count() == 3


def test_a_stop_between_windows_leaves_none_out(spark, scratch):
    import shutil

    sources = {t: os.path.join(scratch, "in", t) for t in ("posts", "comments", "votes", "post_history", "post_links")}
    tags = _frame(spark, "tags", [("s", 1, "a"), ("s", 2, "b")], ["community", "id", "tag_name"])

    def run(out):
        start_relative_popularity(
            spark, sources, tags, f"{scratch}/state", f"{scratch}/{out}", f"{scratch}/{out}-ckpt", "2020-01-01", "2020-12-31", "8 weeks", day_rule="any_kind"
        ).awaitTermination()
        return sorted(rows_of(read_relative_popularity(spark, f"{scratch}/{out}")), key=repr)

    _arrive(spark, scratch, 1)
    whole = run("whole")
    assert len(whole) == 2 * 7 and any(row[-1] for row in whole)
    # the stop left one published window behind, and the first batch is replayed
    one = next(name for name in os.listdir(f"{scratch}/whole/community=s") if name.startswith("start="))
    shutil.copytree(f"{scratch}/whole/community=s/{one}", f"{scratch}/stopped/community=s/{one}")
    assert run("stopped") == whole
    _arrive(spark, scratch, 2)
    batch = Dump({t: (lambda t=t: spark.read.parquet(sources[t])) for t in sources} | {"tags": lambda: tags})
    expected = network_relative_popularity(batch, "2020-01-01", "2020-12-31", "8 weeks", "any_kind").drop("window")
    assert run("stopped") == sorted(rows_of(expected), key=repr)


def test_sessions_are_written_once_they_have_ended(spark, scratch):
    # made-up writing of user 7: copies and a later version count once, 30 minutes after the last event is still in time
    sources = {name: os.path.join(scratch, "in", name) for name in ("posts", "comments")}
    post = lambda i, user, minute, day=1, edited=1: ("s", i, 1, user, f"2020-01-{day:02}T10:{minute:02}:00.000", f"2020-01-{edited:02}T10:00:00.000")
    comment = lambda i, user, minute, day=1: ("s", i, 1, user, f"2020-01-{day:02}T10:{minute:02}:00.000")

    def arrive(posts, comments):
        _frame(spark, "posts", posts, ["community", "id", "post_type_id", "owner_user_id", "creation_date", "last_activity_date"]).coalesce(1).write.mode("append").parquet(sources["posts"])
        _frame(spark, "comments", comments, ["community", "id", "post_id", "user_id", "creation_date"]).coalesce(1).write.mode("append").parquet(sources["comments"])
        start_user_sessions(spark, sources, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"), max_files_per_trigger=1).awaitTermination()
        clock = lambda name: F.date_format(name, "dd HH:mm")
        return sorted(tuple(r) for r in read_user_sessions(spark, os.path.join(scratch, "out")).select("user_id", clock("session_start"), clock("session_end"), "events").collect())

    assert arrive([post(1, 7, 30), post(1, 7, 30), post(2, None, 1)], [comment(1, 7, 59), ("s", 2, 1, 8, "N/A")]) == []
    assert arrive([post(3, 7, 0), post(4, 8, 0, day=3)], []) == [(7, "01 10:00", "01 10:59", 3)]
    assert arrive([post(1, 7, 30, edited=4), post(5, 8, 31, day=3), post(6, 9, 0, day=9)], [comment(3, 8, 30, day=3)]) == [(7, "01 10:00", "01 10:59", 3), (8, "03 10:00", "03 10:31", 3)]


def test_many_small_result_folders_are_shared_out(spark, scratch):
    from tagtrends.streaming.activity_stream import replace_partitions

    replace_partitions(spark.range(400).selectExpr("id", "id % 40 AS month"), f"{scratch}/out", ["month"])
    writers = {name.split("-")[1] for _, _, names in os.walk(f"{scratch}/out") for name in names if name.startswith("part-")}
    assert len(writers) > 4 and spark.read.parquet(f"{scratch}/out").count() == 400


def test_a_batch_is_stored_in_few_files(spark, scratch):
    from tagtrends.streaming.activity_stream import store_batch

    batch = spark.range(0, 400, 1, 8).selectExpr("'posts' AS table", "concat('s', id % 5) AS community", "id")
    store_batch(batch, 0, f"{scratch}/rows")
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(f"{scratch}/rows") for name in names) == 5
    assert spark.read.parquet(f"{scratch}/rows").count() == 400
