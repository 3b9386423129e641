"""Laws of the popularity result and the shape of its plan."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagtrends.functions import INTERVAL_COUNT_COLUMNS, SHARE_COLUMNS
from tagtrends.operators.popularity import relative_popularity
from tagtrends.sources import open_dump
from tests.conftest import data_dir

SITE, START, END = "velocode", "2020-01-01", "2022-12-31"


def test_shares_sum_to_one_and_rows_are_windows_times_tags(spark):
    dump = open_dump(spark, data_dir("sf0.1"))
    df = relative_popularity(dump, SITE, START, END, "56 days", "any_kind")
    sums = df.groupBy("start").agg(*[F.sum(c).alias(c) for c in SHARE_COLUMNS]).collect()
    for row in sums:
        for c in SHARE_COLUMNS:
            assert row[c] is None or abs(row[c] - 1.0) < 1e-9
    tags = dump.for_site(SITE).tags.select("tag_name").distinct().count()
    assert df.count() == df.select("start").distinct().count() * tags


def test_any_kind_counts_cover_all_kinds_counts(spark):
    dump = open_dump(spark, data_dir("sf0.1"))
    strict = relative_popularity(dump, SITE, START, END, "56 days", "all_kinds")
    loose = relative_popularity(dump, SITE, START, END, "56 days", "any_kind")
    joined = strict.alias("s").join(loose.alias("l"), ["start", "tag"])
    for c in INTERVAL_COUNT_COLUMNS:
        assert joined.where(F.col(f"s.{c}") > F.coalesce(F.col(f"l.{c}"), F.lit(-1))).count() == 0


def test_grand_totals_do_not_depend_on_interval(spark):
    dump = open_dump(spark, data_dir("sf0.1"))
    totals = []
    for interval in ["1 day", "2 weeks", "56 days", "90 days"]:
        df = relative_popularity(dump, SITE, START, END, interval, "any_kind")
        totals.append(df.agg(*[F.sum(c) for c in INTERVAL_COUNT_COLUMNS]).first())
    assert all(t == totals[0] for t in totals)


def test_result_does_not_depend_on_partitioning_or_zone(spark):
    dump = open_dump(spark, data_dir("sf0.01"))
    base = relative_popularity(dump, SITE, START, END, "8 weeks", "any_kind").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        other = relative_popularity(dump, SITE, START, END, "8 weeks", "any_kind").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, base), key=repr) == sorted(map(tuple, other), key=repr)


def test_flagship_plan_is_all_jvm_and_has_no_cartesian_product(spark):
    df = relative_popularity(open_dump(spark, data_dir("sf0.01")), SITE, START, END, "56 days")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert banned not in plan
    assert "PushedFilters: [IsNotNull(community), EqualTo(community,velocode)" in plan


def test_one_day_and_reversed_ranges(spark):
    dump = open_dump(spark, data_dir("sf0.01"))
    tags = dump.for_site(SITE).tags.select("tag_name").distinct().count()
    one = relative_popularity(dump, SITE, "2021-03-04", "2021-03-04", "1 week")
    assert one.count() == tags and one.select("start").distinct().count() == 1
    assert relative_popularity(dump, SITE, "2021-03-05", "2021-03-04", "1 week").count() == 0
