"""Incremental refresh: equal to a full run, recomputing only windows that new rows can change."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagtrends.operators.popularity import relative_popularity
from tagtrends.plans.incremental import read_stored_popularity, refresh_popularity
from tagtrends.sources import open_dump
from tests.conftest import data_dir
from tests.oracle import rows_of

SITE, START, END, INTERVAL = "velocode", "2020-01-01", "2022-12-31", "56 days"
RULE = "any_kind"  # under the other rule a small sample has no active day
ACTIVITY = ("posts", "comments", "votes", "post_history", "post_links")


def _split(df, share):
    keyed = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(100)))
    return keyed.where(F.col("_k") < share).drop("_k"), keyed.where(F.col("_k") >= share).drop("_k")


def test_refresh_recomputes_touched_windows_only(spark, scratch):
    source = data_dir("sf0.01")
    staged, store = f"{scratch}/staged", f"{scratch}/store"
    later = {}
    for name in ACTIVITY:
        older, newer = _split(spark.read.parquet(f"{source}/{name}.parquet"), 97)
        older.write.parquet(f"{staged}/{name}.parquet")
        later[name] = newer
    spark.read.parquet(f"{source}/tags.parquet").write.parquet(f"{staged}/tags.parquet")
    args = (SITE, START, END, INTERVAL)
    before = rows_of(relative_popularity(open_dump(spark, staged), *args, RULE))
    first = refresh_popularity(spark, staged, *args, store, RULE).count()
    assert first == 20

    for name, rows in later.items():
        rows.write.mode("append").parquet(f"{staged}/{name}.parquet")
    recomputed = {r.window for r in refresh_popularity(spark, staged, *args, store, RULE).collect()}
    full = relative_popularity(open_dump(spark, staged), *args, RULE)
    assert sorted(rows_of(read_stored_popularity(spark, store, SITE, INTERVAL, RULE)), key=repr) == sorted(rows_of(full), key=repr)

    after = rows_of(full)
    changed_starts = {r[1] for r in set(after) - set(before)}
    recomputed_starts = {r.start for r in full.select("start", (F.floor(F.unix_date("start") / 56)).alias("w"))
                         .where(F.col("w").isin(list(recomputed))).distinct().collect()}
    assert changed_starts <= recomputed_starts
    assert len(recomputed) < 20, "a 3% append should not touch every window"

    assert refresh_popularity(spark, staged, *args, store, RULE).count() == 0


def test_settings_never_mix_and_dates_can_move(spark, scratch):
    root, store = data_dir("sf0.01"), f"{scratch}/store"
    stored = lambda *key: sorted(rows_of(read_stored_popularity(spark, store, *key)), key=repr)
    full = lambda site, *rest: sorted(rows_of(relative_popularity(open_dump(spark, root), site, *rest)), key=repr)
    other = next(r.community for r in open_dump(spark, root).tags.select("community").distinct().collect() if r.community != SITE)
    refresh_popularity(spark, root, SITE, "2020-01-01", "2021-12-15", INTERVAL, store, RULE)
    refresh_popularity(spark, root, SITE, "2020-01-01", "2020-03-31", "4 weeks", store, RULE)
    refresh_popularity(spark, root, other, "2020-01-01", "2020-03-31", INTERVAL, store, RULE)
    for end, most in (("2022-12-31", 8), ("2021-06-30", 11)):
        assert 0 < refresh_popularity(spark, root, SITE, "2020-01-01", end, INTERVAL, store, RULE).count() <= most
        got = stored(SITE, INTERVAL, RULE)
        assert got == full(SITE, "2020-01-01", end, INTERVAL, RULE) and any(row[-1] for row in got)
    assert stored(SITE, "4 weeks", RULE) == full(SITE, "2020-01-01", "2020-03-31", "4 weeks", RULE)
    assert stored(other, INTERVAL, RULE) == full(other, "2020-01-01", "2020-03-31", INTERVAL, RULE)
