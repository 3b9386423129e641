"""Incremental refresh of stored popularity results after new dump rows are added.

State is kept apart for every site, interval and day rule, under ``<store>/<site>/<interval>/<day rule>``:

* ``result/start=<day>/`` — the result rows, one folder per window;
* ``dates.parquet`` — the date range they were computed for;
* ``files.parquet`` — the input files already reflected in the result, per table;
* ``dictionary.parquet`` — a fingerprint of the site's dictionary.

A refresh finds the rows of files not seen before and the windows holding the days they can
change (see :mod:`tagtrends.operators.changes`), and the windows with days that entered or left the date
range. Only those are recomputed (activity is filtered to their days before the tag lookup join) and
rewritten with dynamic partition overwrite; a changed dictionary recomputes every window. The other files
are written after the results, so a refresh stopped midway starts from the same changes again and ends
equal to a full run.
"""

from __future__ import annotations

from datetime import date, timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.operators.popularity import RESULT_COLUMNS, network_relative_popularity
from tagtrends.operators.changes import affected_days
from tagtrends.operators.windows import Interval, parse_date, parse_interval
from tagtrends.session import checkpoint_dir, read_parquet_if_present
from tagtrends.sources.staged import Dump, read_staged_table

TABLES = ("posts", "comments", "votes", "post_history", "post_links", "tags")


def _tables_with_files(spark: SparkSession, root: str, site: str) -> dict[str, DataFrame]:
    return {
        n: read_staged_table(spark, root, n, with_file=True).where(F.col("community") == site) for n in TABLES
    }


def _input_files(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, file) of every input file holding rows of the site.

    Only the file-path metadata column is read, and each task reduces it to its few distinct
    files before the shuffle.
    """
    frames = [df.select(F.lit(n).alias("table"), F.col("_file").alias("file")) for n, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def dictionary_fingerprint(tags: DataFrame) -> DataFrame:
    """(fingerprint): XOR of the hashes of the distinct tag names."""
    names = tags.select("tag_name").where(F.col("tag_name").isNotNull()).distinct()
    return names.agg(F.coalesce(F.bit_xor(F.xxhash64("tag_name")), F.lit(0)).alias("fingerprint"))


def touched_windows(tables: dict[str, DataFrame], seen: DataFrame, interval, start: date, end: date) -> DataFrame:
    """(community, window) of the windows that rows from unseen files can change."""

    def new_rows(name: str) -> DataFrame:
        seen_files = seen.where(F.col("table") == name).select(F.col("file").alias("_file"))
        return tables[name].join(seen_files, "_file", "left_anti")

    stored = Dump({n: (lambda df=df: df) for n, df in tables.items()})
    new = Dump({n: (lambda n=n: new_rows(n)) for n in tables})
    days = affected_days(stored, new)
    in_range = days.where(F.col("creation_date").between(F.lit(start), F.lit(end)))
    return in_range.select("community", interval.window_index(F.col("creation_date")).alias("window")).distinct()


def _folder(store: str, site: str, interval: str, day_rule: str) -> str:
    return f"{store.rstrip('/')}/{quote(site, safe='')}/{parse_interval(interval).label}/{day_rule}"


def moved_windows(interval: Interval, old: tuple[date, date], new: tuple[date, date]) -> list[int]:
    """Windows with a day that is in one of two date ranges but not in the other."""
    days = {(first + timedelta(n)) for first, last in (old, new) for n in range((last - first).days + 1)}
    inside = lambda day, span: span[0] <= day <= span[1]
    return sorted({(day - date(1970, 1, 1)).days // interval.days for day in days if inside(day, old) != inside(day, new)})


def refresh_popularity(
    spark: SparkSession, root: str, site: str, start: str, end: str, interval: str, store: str,
    day_rule: str = "all_kinds",
) -> DataFrame:
    """Bring the stored results of one site up to date with the staged tables under ``root``.

    Returns (window) of the windows recomputed by this refresh.
    """
    store = _folder(store, site, interval, day_rule)
    checkpoint_dir(spark)
    start_d, end_d, iv = parse_date(start), parse_date(end), parse_interval(interval)
    tables = _tables_with_files(spark, root, site)
    files = _input_files(tables).checkpoint()
    seen = read_parquet_if_present(spark, f"{store}/files.parquet")
    fingerprint = dictionary_fingerprint(tables["tags"]).checkpoint()
    old_fingerprint = read_parquet_if_present(spark, f"{store}/dictionary.parquet")
    same_dictionary = (
        old_fingerprint is not None
        and fingerprint.join(old_fingerprint, "fingerprint", "left_semi").limit(1).count() == 1
    )
    windows = None
    dates = read_parquet_if_present(spark, f"{store}/dates.parquet")
    if seen is not None and dates is not None and same_dictionary:
        moved = spark.createDataFrame([(site, w) for w in moved_windows(iv, tuple(dates.first()), (start_d, end_d))], "community string, window bigint")
        windows = touched_windows(tables, seen, iv, start_d, end_d).unionByName(moved).distinct().checkpoint()
    dump = Dump({n: (lambda df=df: df.drop("_file")) for n, df in tables.items()})
    result = network_relative_popularity(dump, start_d, end_d, iv, day_rule, windows=windows)
    (
        result.select(*RESULT_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("start").parquet(f"{store}/result")
    )
    files.write.mode("overwrite").parquet(f"{store}/files.parquet")
    fingerprint.write.mode("overwrite").parquet(f"{store}/dictionary.parquet")
    spark.createDataFrame([(start_d, end_d)], "first date, last date").write.mode("overwrite").parquet(f"{store}/dates.parquet")
    if windows is None:
        return result.select("window").distinct()
    return windows.select("window")


def read_stored_popularity(spark: SparkSession, store: str, site: str, interval: str, day_rule: str = "all_kinds") -> DataFrame:
    """One site's stored results in the column order of the popularity result.

    Windows that a later refresh with a shorter date range left behind are not returned.
    """
    folder = _folder(store, site, interval, day_rule)
    first, last = spark.read.parquet(f"{folder}/dates.parquet").first()
    rows = spark.read.parquet(f"{folder}/result").where((F.col("start") <= F.lit(last)) & (F.col("end") > F.lit(first)))
    return rows.select(*RESULT_COLUMNS)
