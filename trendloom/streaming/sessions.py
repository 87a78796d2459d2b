"""Streaming sessionization of searches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.operators.sessions import (
    sessionize_intervals,
    session_time_bucket,
    interval_bounds,
)
from trendloom.sources.scratch import new_scratch_path, temporary
from trendloom.sources.tables import NUM_BUCKETS, KeyedTable, hash_bucket
from trendloom.streaming.feeds import ALL_AVAILABLE, IngestConfig

SESSION_KEY = ["user_id", "started_at"]
SESSION_SCHEMA = (
    "user_id string, started_at timestamp, ended_at timestamp, num_searches bigint, "
    "num_area_searches bigint"
)


def merge_into_sessions(table: KeyedTable, searches: DataFrame, batch: int) -> None:
    """Create, extend and merge sessions from a batch of searches, deleting superseded ones."""
    bucket_stats = searches.groupBy("user_id", session_time_bucket()).agg(
        *interval_bounds(),
        F.count("*").alias("num_searches"),
        F.count_if("is_image_area").alias("num_area_searches"),
    )
    with temporary(bucket_stats) as intervals:
        existing = table.lookup(intervals.select("user_id").distinct())
        table.upsert(
            _session_changes(existing, intervals), batch, delete_if=F.col("is_absorbed")
        )


def _session_changes(
    existing_sessions: DataFrame, new_intervals: DataFrame
) -> DataFrame:
    session_window = Window.partitionBy("user_id", "session_start")
    is_new = F.col("slot").isNotNull()
    return (
        sessionize_intervals(
            existing_sessions.unionByName(new_intervals, allowMissingColumns=True)
        )
        .withColumns(
            {
                "ended_at": F.max("ended_at").over(session_window),
                "num_searches": F.sum("num_searches").over(session_window),
                "num_area_searches": F.sum("num_area_searches").over(session_window),
                "has_changed": F.bool_or(is_new).over(session_window),
                "is_absorbed": F.col("started_at") > F.col("session_start"),
            }
        )
        # The first interval represents the session; stored sessions merged into it are deleted.
        .where(F.col("has_changed") & ~(is_new & F.col("is_absorbed")))
        .dropDuplicates(SESSION_KEY)
    )


def stream_search_sessions(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    ingest: IngestConfig = ALL_AVAILABLE,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain a table of sessions, including open ones, that accepts arbitrarily late searches.

    The table itself is the state store. Spark's session windows would either need a watermark,
    which drops late rows, or rewrite every session in each batch. The table is hash-partitioned
    into ``buckets`` buckets by user, and a batch reads only the buckets of its own users.
    """
    warehouse = warehouse or new_scratch_path(spark)
    bucket = hash_bucket("user_id", buckets=buckets)
    table = KeyedTable(
        spark, f"{warehouse}/sessions", SESSION_SCHEMA, SESSION_KEY, part=bucket
    )
    searches = ingest.clean_searches(spark, source_dir)
    writer = searches.writeStream.foreachBatch(partial(merge_into_sessions, table))
    ingest.run(spark, writer, f"{warehouse}/checkpoints/sessions")
    return table.read()
