"""Streaming popularity jobs: daily tag counts, the flagship, and the current-posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrends.functions import DAY_COUNT_COLUMNS
from tagtrends.operators.activity import tagged_day_counts
from tagtrends.operators.changes import affected_days
from tagtrends.operators.popularity import RESULT_COLUMNS, daily_counts_from_tagged, network_relative_popularity
from tagtrends.operators.windows import parse_date, parse_interval, range_window_indexes
from tagtrends.operators.posts import current_post_tags, merge_post_versions
from tagtrends.schemas import STAGED
from tagtrends.session import read_parquet_if_present
from tagtrends.sinks import write_sites
from tagtrends.sources.staged import Dump
from tagtrends.streaming.activity_stream import start_partial_refresh


def daily_tag_counts(dump: Dump, days: DataFrame | None = None) -> DataFrame:
    """Daily counts per (community, creation_date, tag), 0 for absent kinds, over all days or ``days``."""
    lookup = current_post_tags(dump.posts)
    tagged = tagged_day_counts(lookup, dump.comments, dump.votes, dump.post_history, dump.post_links, days=days)
    return daily_counts_from_tagged(tagged, "any_kind")


def _month(day: F.Column) -> F.Column:
    return F.date_format(day, "yyyy-MM")


def daily_counts_of_changed_months(stored: Dump, new: Dump) -> DataFrame:
    """Daily counts of every (site, month) holding a day the new rows can change, plus one
    placeholder row per such month (null tag), so a month whose activity all moved away is
    still replaced. :func:`read_daily_tag_counts` drops the placeholders."""
    months = affected_days(stored, new).select("community", F.trunc("creation_date", "month").alias("_m")).distinct()
    days = months.select("community", F.explode(F.sequence("_m", F.last_day("_m"))).alias("creation_date"))
    counts = daily_tag_counts(stored, days).withColumn("month", _month(F.col("creation_date")))
    placeholders = months.select(
        "community",
        F.col("_m").alias("creation_date"),
        F.lit(None).cast("string").alias("tag"),
        *[F.lit(0).cast("bigint").alias(c) for c in DAY_COUNT_COLUMNS],
        _month(F.col("_m")).alias("month"),
    )
    return counts.unionByName(placeholders)


def start_daily_tag_counts(
    spark: SparkSession, sources: dict[str, str], state_root: str, output_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``output_path`` (partitioned by community and month) equal to the daily counts of all
    rows so far; each micro-batch rewrites only the months it can change."""
    empty_tags = spark.createDataFrame([], STAGED["tags"])
    return start_partial_refresh(
        spark, sources, state_root, output_path, daily_counts_of_changed_months, ["community", "month"],
        empty_tags, checkpoint, available_now, max_files_per_trigger,
    )


def read_daily_tag_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The streamed daily counts: (community, creation_date, tag, six counts)."""
    df = spark.read.parquet(output_path).where(F.col("tag").isNotNull())
    return df.select("community", "creation_date", "tag", *DAY_COUNT_COLUMNS)


def start_relative_popularity(
    spark: SparkSession, sources: dict[str, str], tags: DataFrame, state_root: str, output_path: str,
    checkpoint: str, start: str, end: str, interval: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, day_rule: str = "all_kinds",
) -> StreamingQuery:
    """Keep ``output_path`` (partitioned by community and window start) equal to the popularity of
    every site seen so far. A micro-batch rewrites the windows holding days it can change, late
    rows included, and writes whatever windows its sites still lack, be it in a site's first
    batch or after a stop in the middle of one."""
    start_d, end_d, iv = parse_date(start), parse_date(end), parse_interval(interval)

    def compute(stored: Dump, new: Dump) -> DataFrame:
        days = affected_days(stored, new).where(F.col("creation_date").between(F.lit(start_d), F.lit(end_d)))
        windows = days.select("community", iv.window_index(F.col("creation_date")).alias("window"))
        sites = new.posts.select("community")
        for name in ("comments", "votes", "post_history", "post_links"):
            sites = sites.unionByName(new.table(name).select("community"))
        every = sites.distinct().select("community", F.explode(range_window_indexes(iv, start_d, end_d)).alias("window"))
        published = read_parquet_if_present(spark, output_path)
        if published is not None:
            there = published.select("community", F.col("start").alias("_start")).distinct()
            every = every.withColumn("_start", iv.window_start_day(F.col("window"))).join(there, ["community", "_start"], "left_anti").drop("_start")
        chosen = windows.unionByName(every).distinct()
        result = network_relative_popularity(stored, start_d, end_d, iv, day_rule, windows=chosen)
        return result.drop("window")

    return start_partial_refresh(
        spark, sources, state_root, output_path, compute, ["community", "start"], tags, checkpoint,
        available_now, max_files_per_trigger,
    )


def read_relative_popularity(spark: SparkSession, output_path: str) -> DataFrame:
    """The streamed popularity result: (community, RESULT_COLUMNS)."""
    return spark.read.parquet(output_path).select("community", *RESULT_COLUMNS)


def store_posts(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Add a micro-batch's latest post versions to the table of current posts, as files of their own.

    Files of earlier batches are never touched, so a stop cannot lose a row, and a batch costs what it
    holds. Replaying a batch replaces its own files.
    """
    latest = merge_post_versions(batch.select(*STAGED["posts"].names)).withColumn("batch", F.lit(batch_id))
    latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table_path)


def start_post_merge(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the table of current posts up to date with a stream of staged post rows."""
    reader = spark.readStream.schema(STAGED["posts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(lambda df, batch_id: store_posts(df, batch_id, table_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_posts(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per (community, id): the latest of the versions that the batches stored."""
    return merge_post_versions(spark.read.schema(STAGED["posts"]).parquet(table_path).select(*STAGED["posts"].names))


def compact_posts(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the current posts to ``new_path`` as one table by site, for readers that need no further updates."""
    write_sites(read_current_posts(spark, table_path), new_path)
