"""Structured Streaming over appended dump rows.

Rows of the five activity tables arrive in any order: comments before their post, late rows
with old days, later post versions. A micro-batch is handled with ``foreachBatch`` in three
idempotent steps:

1. its rows are stored under ``<state>/rows/table=<t>/community=<site>/batch=<id>`` with dynamic partition
   overwrite, so replaying a batch after a failure rewrites the same partitions. From here on only
   the files of the sites in the batch are read;
2. the days the batch can change are derived (:mod:`tagtrends.operators.changes`): the days of
   its new rows, and every day with activity on a post that got a new version (or on that
   post's answers), since a new version may move all of that activity to other tags;
3. the output partitions holding those days are recomputed from all stored rows and replaced,
   again with dynamic partition overwrite.

So a late row updates its own day and window, and a newer post version re-attributes every
activity on the post. Progress is kept in the query's checkpoint, so a restart resumes after the
last committed batch; a replayed batch recomputes the same partitions to the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrends.schemas import STAGED
from tagtrends.sources.staged import Dump

ACTIVITY_TABLES = ("posts", "comments", "votes", "post_history", "post_links")

STREAM_COLUMNS = {
    "posts": ["community", "id", "post_type_id", "parent_id", "creation_date", "last_activity_date", "tags"],
    "comments": ["community", "id", "post_id", "creation_date"],
    "votes": ["community", "id", "post_id", "creation_date"],
    "post_history": ["community", "id", "post_id", "creation_date"],
    "post_links": ["community", "id", "post_id", "creation_date"],
}
"""Columns each table contributes to popularity; everything else is not carried."""

_UNIFIED = ["community", "id", "post_id", "post_type_id", "parent_id", "creation_date", "last_activity_date", "tags"]


_STORED = "id bigint, post_id bigint, post_type_id int, parent_id bigint, creation_date string, last_activity_date string, tags string, table string, community string, batch bigint"
"""Schema of the stored rows; stated, so that a site name of digits stays text."""


def _unified(df: DataFrame, table: str) -> DataFrame:
    types = {f.name: f.dataType for f in STAGED[table].fields}
    cols = []
    for c in _UNIFIED:
        if c in STREAM_COLUMNS[table]:
            cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            dtype = {"post_id": "bigint", "post_type_id": "int", "parent_id": "bigint"}.get(c, "string")
            cols.append(F.lit(None).cast(dtype).alias(c))
    return df.select(F.lit(table).alias("table"), *cols)


def activity_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One streaming DataFrame over the Parquet folders of the five activity tables."""
    streams = []
    for table in ACTIVITY_TABLES:
        reader = spark.readStream.schema(STAGED[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.parquet(sources[table])
        streams.append(_unified(raw, table))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def stored_dump(spark: SparkSession, rows_path: str, tags: DataFrame, sites: list[str], batch_id: int | None = None) -> Dump:
    """Stored rows of ``sites`` as a dump of the five activity tables plus the dictionary ``tags``; of one batch only, if given."""
    rows = spark.read.schema(_STORED).parquet(rows_path).where(F.col("community").isin(sites))
    rows = rows if batch_id is None else rows.where(F.col("batch") == batch_id)
    frames = {n: (lambda n=n: rows.where(F.col("table") == n).select(*STREAM_COLUMNS[n])) for n in ACTIVITY_TABLES}
    return Dump(frames | {"tags": lambda: tags.where(F.col("community").isin(sites))})


def store_batch(batch: DataFrame, batch_id: int, rows_path: str) -> None:
    """Store one micro-batch's rows, replacing any earlier attempt of the same batch."""
    (
        batch.withColumn("batch", F.lit(batch_id))
        .hint("rebalance", "table", "community")  # or every task would write a small file for every site
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table", "community", "batch")
        .parquet(rows_path)
    )


def replace_partitions(result: DataFrame, output_path: str, partition_columns: list[str]) -> None:
    """Write ``result`` replacing only the output partitions it holds rows for, one file each."""
    # a number of its own, or adaptive execution would leave thousands of small files to few tasks
    tasks = result.sparkSession.sparkContext.defaultParallelism * 2
    (
        result.repartition(tasks, *[F.col(c) for c in partition_columns])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(output_path)
    )


def start_partial_refresh(
    spark: SparkSession,
    sources: dict[str, str],
    state_root: str,
    output_path: str,
    compute: Callable[[Dump, Dump], DataFrame],
    partition_columns: list[str],
    tags: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream that keeps ``output_path`` current.

    ``compute(stored, new)`` returns the rows of every output partition the new rows can change,
    computed from all stored rows; those partitions are replaced.
    """
    rows_path = f"{state_root.rstrip('/')}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, rows_path)
        rows = spark.read.schema(_STORED).parquet(rows_path)
        sites = [row["community"] for row in rows.where(F.col("batch") == batch_id).select("community").distinct().collect()]
        if sites:
            new = stored_dump(spark, rows_path, tags, sites, batch_id)
            replace_partitions(compute(stored_dump(spark, rows_path, tags, sites), new), output_path, partition_columns)

    writer = activity_stream(spark, sources, max_files_per_trigger).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
