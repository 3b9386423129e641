"""Reports and rankings on small frames built here, including ties and short dictionaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagtrends.functions import INTERVAL_COUNT_COLUMNS, SHARE_COLUMNS, TOTAL_COLUMNS
from tagtrends.operators.popularity import RESULT_COLUMNS
from tagtrends.operators.reports import (
    number_rows,
    popularity_report,
    rising_tags,
    tag_ranking,
    tag_share_change,
    top_share_comparison,
    top_tags,
)


def fake_result(spark, tags, windows=3):
    rows = []
    for w in range(windows):
        start = dt.date(2020, 1, 2) + dt.timedelta(days=7 * w)
        for i, t in enumerate(tags):
            counts = [None] * 6 if (i + w) % 3 == 0 else [i + w + 1] * 6
            totals = [10 * (k + 1) for k in range(6)]
            shares = [None if c is None else c / tot for c, tot in zip(counts, totals)]
            rows.append((t, start, start + dt.timedelta(days=7), *counts, *totals, *shares))
    schema = ", ".join(
        ["tag string", "start date", "`end` date"]
        + [f"{c} bigint" for c in INTERVAL_COUNT_COLUMNS + TOTAL_COLUMNS]
        + [f"{c} double" for c in SHARE_COLUMNS]
    )
    return spark.createDataFrame(rows, schema)


def test_positions_match_a_global_sort(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("g"), F.col("id").cast("string").alias("v")).repartition(5)
    numbered = number_rows(df, "g", [F.col("v")]).collect()
    expected = sorted(((r.g, r.v) for r in numbered))
    assert [(r.g, r.v) for r in sorted(numbered, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in numbered) == list(range(1, 501))


def test_report_fills_zeros(spark):
    report = popularity_report(fake_result(spark, ["b", "a"]))
    assert report.columns[0] == "position" and report.columns[1:] == RESULT_COLUMNS
    assert report.where(F.col(SHARE_COLUMNS[0]).isNull()).count() == 0


def test_ranking_ties_and_copies(spark):
    tags = spark.createDataFrame(
        [(1, "b", 5, None, None), (2, "a", 5, None, None), (2, "a", 5, None, None), (3, "c", 9, None, None)],
        "id long, tag_name string, count long, excerpt_post_id long, wiki_post_id long",
    )
    assert [(r.position, r.tag_name) for r in tag_ranking(tags).orderBy("position").collect()] == [
        (1, "c"), (2, "a"), (3, "b")
    ]
    assert top_tags(tags, 10).count() == 3


def test_comparison_has_null_ranks_beyond_the_dictionary(spark):
    result = fake_result(spark, ["x", ".net"])
    report = popularity_report(result)
    tags = spark.createDataFrame([(1, "x", 2), (2, ".net", 1)], "id long, tag_name string, count long").withColumns(
        {"excerpt_post_id": F.lit(None).cast("bigint"), "wiki_post_id": F.lit(None).cast("bigint")}
    )
    wide = top_share_comparison(report, top_tags(tags, 4), 4, "2020-01-01", "2020-01-31")
    rows = wide.collect()
    assert len(rows) == 6 * 3
    assert all(r.share_3 is None and r.share_4 is None for r in rows)


def test_rising_tags_ranks_largest_change(spark):
    report = popularity_report(fake_result(spark, ["a", "b", "c"]))
    change = tag_share_change(report)
    assert change.where(F.col("previous_share").isNull()).count() == 3
    top = rising_tags(change, 2).collect()
    for start in {r.start for r in top}:
        ranks = sorted((r.rank, -r.change, r.tag) for r in top if r.start == start)
        assert [x[0] for x in ranks] == [1, 2]
        assert ranks == sorted(ranks, key=lambda x: (x[1], x[2]))


def test_ranking_puts_missing_counts_last(spark):
    tags = spark.createDataFrame(
        [(1, "a", None, None, None), (2, "b", 3, None, None), (3, "c", 3, None, None), (4, "d", 7, None, None)],
        "id long, tag_name string, count long, excerpt_post_id long, wiki_post_id long",
    )
    assert [r.tag_name for r in tag_ranking(tags).orderBy("position").collect()] == ["d", "b", "c", "a"]
