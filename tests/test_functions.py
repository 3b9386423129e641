"""Column functions: time parsing, tag lists and window alignment, including malformed input."""

from __future__ import annotations

import datetime as dt

import pytest

from tagtrends.functions import parse_day, parse_tags, parse_utc_timestamp
from tagtrends.operators.windows import parse_date, parse_interval


def test_parse_day(spark):
    texts = [
        ("2020-01-08T23:59:59.999", dt.date(2020, 1, 8)),
        ("2020-01-08 10:00:00", dt.date(2020, 1, 8)),
        ("2019-02-30T01:00:00.000", None),
        ("2020-13-01T00:00:00.000", None),
        ("N/A", None),
        ("", None),
        ("bad", None),
        (None, None),
        ("2020-01-01", None),
        ("2020-01-01T24:00:00", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert got == [d for _, d in texts]


def test_parse_utc_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-03-08T02:30:00.000",)], "t string")
        micros = df.selectExpr("t").select(parse_utc_timestamp("t").alias("ts")).selectExpr("unix_micros(ts)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2020, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_parse_tags(spark):
    cases = [
        ("<a><b><a>", ["a", "b"]),
        ("<A><a>", ["A", "a"]),
        ("", [""]),
        ("<>", [""]),
        (None, None),
        ("|a|b|", ["|a|b|"]),
        ("<c#><c++><.net><007>", ["c#", "c++", ".net", "007"]),
        ("< a ><a>", [" a ", "a"]),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in df.select(parse_tags("t")).collect()] == [e for _, e in cases]


@pytest.mark.parametrize("text", ["1 month", "0 days", "8weeks", "", "-1 days", "1.5 days", "2 years"])
def test_interval_rejected(text):
    with pytest.raises(ValueError):
        parse_interval(text)


def test_interval_parsed():
    assert parse_interval("56 days").days == 56
    assert parse_interval("8 weeks").days == 56
    assert parse_interval("1 week").label == "1week"
    with pytest.raises(ValueError):
        parse_interval("36 hours")
    assert not parse_interval("36 hours", whole_days_only=False).whole_days


@pytest.mark.parametrize("text", ["2020-1-1", "2020/01/01", "2020-02-30", "today"])
def test_bad_dates_rejected(text):
    with pytest.raises(ValueError):
        parse_date(text)


@pytest.mark.parametrize(
    "day, interval, start, end",
    [
        ("2010-01-01", "8 weeks", "2009-11-12", "2010-01-07"),
        ("2010-01-01", "13 weeks", "2009-11-12", "2010-02-11"),
        ("2020-01-02", "1 week", "2020-01-02", "2020-01-09"),
        ("1969-12-31", "1 week", "1969-12-25", "1970-01-01"),
    ],
)
def test_windows_align_to_epoch(spark, day, interval, start, end):
    from pyspark.sql import functions as F

    iv = parse_interval(interval)
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    idx = iv.window_index(F.col("d"))
    row = df.select(iv.window_start_day(idx).alias("s"), iv.window_end_day(idx).alias("e")).first()
    assert (row.s.isoformat(), row.e.isoformat()) == (start, end)


def test_sub_day_windows(spark):
    from pyspark.sql import functions as F

    iv = parse_interval("36 hours", whole_days_only=False)
    days = [dt.date(1970, 1, 1) + dt.timedelta(days=i) for i in range(4)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(iv.window_index(F.col("d")).alias("w"), iv.window_start_day(iv.window_index(F.col("d"))).alias("s")).collect()
    assert [r.w for r in rows] == [0, 0, 1, 2]
    assert [r.s for r in rows] == [dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1970, 1, 4)]


def test_date_spine(spark):
    from tagtrends.operators.windows import date_spine

    days = [r[0] for r in date_spine(spark, dt.date(2020, 2, 27), dt.date(2020, 3, 1)).collect()]
    assert days == [dt.date(2020, 2, 27), dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2020, 3, 1)]
    assert date_spine(spark, dt.date(2020, 3, 2), dt.date(2020, 3, 1)).count() == 0


def test_answer_tags_follow_their_question(spark):
    from tagtrends.operators.posts import answer_tags, question_tags

    posts = spark.createDataFrame(
        [("s", 1, 1, None, "<a><b>"), ("s", 2, 2, 1, "<own>"), ("s", 3, 2, 99, None), ("t", 2, 2, 1, None)],
        "community string, id long, post_type_id int, parent_id long, tags string",
    )
    assert [(r.post_id, r.tags) for r in question_tags(posts).collect()] == [(1, ["a", "b"])]
    assert [(r.community, r.post_id, r.tags) for r in answer_tags(posts).collect()] == [("s", 2, ["a", "b"])]
