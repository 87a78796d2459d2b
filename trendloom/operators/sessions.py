"""Sessionization of searches that avoids sorting all of a user's rows in a single task.

Time is split into buckets as long as the session timeout. A user's rows in one bucket always share
a session, so they are first aggregated into an interval from the first event to the last. Window
functions run only on these intervals: at most 48 per user per day, regardless of search volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.times import shift_timestamp, time_bucket
from trendloom.operators.joins import skew_join
from trendloom.operators.ordered import previous_value

SESSION_TIMEOUT = timedelta(minutes=30)


def session_time_bucket() -> Column:
    """Return the time bucket of ``created_at``, aliased as ``slot``."""
    return time_bucket("created_at", SESSION_TIMEOUT).alias("slot")


def interval_bounds() -> list[Column]:
    """Return aggregate expressions for a group's ``started_at`` and ``ended_at``."""
    return [
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
    ]


def sessionize_intervals(intervals: DataFrame) -> DataFrame:
    """Add ``session_start`` to intervals, which may overlap but must be few per user and bucket."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("started_at") <= shift_timestamp(
        previous_max_end, SESSION_TIMEOUT
    )
    new_session_start = F.when(is_same_session, None).otherwise(F.col("started_at"))
    return (
        intervals.withColumn("opened_at", new_session_start)
        .withColumn("session_start", F.max("opened_at").over(user_window))
        .drop("opened_at")
    )


def assign_sessions(intervals: DataFrame) -> DataFrame:
    """Add ``session_start`` to any number of intervals, each contained in its ``slot`` bucket.

    ``session_parts`` is the number of intervals in the session. ``intervals`` is read twice, so
    checkpoint it if it is expensive to compute.
    """
    bucket_keys = ["user_id", "slot"]
    buckets = intervals.groupBy(bucket_keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.count("*").alias("parts"),
    )
    session_size = F.sum("parts").over(Window.partitionBy("user_id", "session_start"))
    sessions = sessionize_intervals(buckets).select(
        *bucket_keys, "session_start", session_size.alias("session_parts")
    )
    return skew_join(intervals, sessions, bucket_keys)


def extract_query_rewrites(searches: DataFrame) -> DataFrame:
    """Count occurrences and distinct users of each change between consecutive session queries."""
    # Duplicates sort together in any order, and all but the first fail the text-change filter.
    events = searches.select("user_id", "created_at", "text")
    order_by = ["created_at", "text"]
    return (
        previous_value(events, F.struct(*order_by), ["user_id"], order_by, "previous")
        .where(
            F.col("created_at")
            <= shift_timestamp("previous.created_at", SESSION_TIMEOUT)
        )
        .where(F.col("text") != F.col("previous.text"))
        .groupBy(
            F.col("previous.text").alias("from_text"), F.col("text").alias("to_text")
        )
        .agg(
            F.count("*").alias("num_steps"),
            F.count_distinct("user_id").alias("num_users"),
        )
    )
