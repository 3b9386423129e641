"""Writing sessions as they end: a stream of posts and comments becomes one row per finished session.

Spark keeps only the open sessions and recent ids as state. A session is written once, after the watermark has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrends.functions import parse_utc_timestamp
from tagtrends.schemas import STAGED

SESSIONS = "community string, user_id bigint, session_start timestamp, session_end timestamp, events bigint"


def finished_sessions(posts: DataFrame, comments: DataFrame, gap_minutes: int = 30, delay: str = "1 day") -> DataFrame:
    """(community, user_id, session_start, session_end, events) of streamed ``posts`` and ``comments``.

    A session is a run of posts and comments of one user, each at most ``gap_minutes`` after the one before. Rows may arrive in any order
    within ``delay`` of the latest one. What arrives later is not counted, which is right for copies and new versions of old posts;
    should new rows come so late, the query's progress reports them (``numRowsDroppedByWatermark``) and ``user_sessions`` gives the whole
    result. Rows without a user or a valid time belong to no session.
    """
    column = lambda df, kind, user: df.select("community", F.lit(kind).alias("kind"), "id", F.col(user).alias("user_id"), parse_utc_timestamp("creation_date").alias("t"))
    events = column(posts, "post", "owner_user_id").unionByName(column(comments, "comment", "user_id")).where("user_id IS NOT NULL AND t IS NOT NULL")
    once = events.withWatermark("t", delay).dropDuplicatesWithinWatermark(["community", "kind", "id"])
    # a session's window ends before the time given here, but an event right at the end of the gap still belongs to it
    window = F.session_window("t", f"{gap_minutes} minutes 1 microsecond")
    found = once.groupBy("community", "user_id", window).agg(F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count(F.lit(1)).alias("events"))
    return found.select("community", "user_id", "session_start", "session_end", "events")


def start_user_sessions(
    spark: SparkSession, sources: dict[str, str], output_path: str, checkpoint: str, gap_minutes: int = 30, delay: str = "1 day",
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every finished session to the table at ``output_path``; ``sources`` names the folders where ``posts`` and ``comments`` arrive."""
    def arriving(name: str) -> DataFrame:
        reader = spark.readStream.schema(STAGED[name])
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(sources[name])

    sessions = finished_sessions(arriving("posts"), arriving("comments"), gap_minutes, delay)
    writer = sessions.writeStream.format("parquet").outputMode("append").option("path", output_path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_user_sessions(spark: SparkSession, output_path: str) -> DataFrame:
    """The sessions that have ended so far."""
    return spark.read.schema(SESSIONS).parquet(output_path)


#: Sessions that a stream with the default settings has written once all rows are in; ``{sessions}`` stands for the statement of all sessions.
FINISHED_SESSIONS_SQL = """WITH sessions AS ({sessions})
SELECT * FROM sessions WHERE session_end < (SELECT max(session_end) FROM sessions) - INTERVAL '1 day 30 minutes'"""
