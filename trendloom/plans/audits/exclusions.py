"""Exclusion list audits: the impact of each entry, and accounts that may need to be added."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.text import normalize
from trendloom.functions.times import shift_timestamp, time_bucket, utc_date
from trendloom.operators.joins import skew_join
from trendloom.operators.ordered import running_sum
from trendloom.operators.searches import drop_null_users, drop_undated, flag_listed
from trendloom.operators.trends import (
    build_attributed_searches,
    rank_trends,
    filter_logs_for_live_run,
)
from trendloom.period import HOUR, PERIOD_END
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import (
    read_events,
    read_exclusions,
    read_logs,
    read_searches,
)
from trendloom.sources.schemas import SEARCH_LOGS
from trendloom.sources.scratch import checkpoint

MINUTE = timedelta(minutes=1)


def exclusion_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the excluded rows and near misses for each exclusion list entry.

    A near miss is a row of an unlisted user whose ID differs from the entry only in case or in
    leading or trailing whitespace.
    """
    entries = (
        read_exclusions(spark, source_dir)
        .groupBy("user_id")
        .agg(F.count("*").alias("times_listed"))
    )
    is_search = F.col("source").isin(*SEARCH_LOGS)
    activity = checkpoint(
        drop_null_users(read_events(spark, source_dir))
        .groupBy("user_id")
        .agg(
            F.count_if(is_search).alias("num_searches"),
            F.count_if(~is_search).alias("num_conversions"),
            F.max("created_at").alias("last_seen_at"),
        )
    )
    near_misses = (
        activity.join(entries, "user_id", "left_anti")
        .groupBy(normalize("user_id").alias("loose_id"))
        .agg(
            F.sum(F.col("num_searches") + F.col("num_conversions")).alias(
                "near_miss_rows"
            )
        )
    )
    return (
        entries.join(activity, "user_id", "left")
        .withColumn("loose_id", normalize("user_id"))
        .join(near_misses, "loose_id", "left")
        .drop("loose_id")
        .fillna(0)
    )


def compute_max_rolling_count(
    events: DataFrame, window_duration: timedelta, output_col: str
) -> DataFrame:
    """Return each user's maximum event count in any sliding window of ``window_duration``.

    Each event adds 1 to a running sum on entering the window and subtracts 1 on leaving it. This
    is linear in the event count, whereas a sliding range frame would rescan a burst for every row.
    """
    deltas = F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(1).alias("step")),
        F.struct(
            shift_timestamp("created_at", window_duration).alias("at"),
            F.lit(-1).alias("step"),
        ),
    )
    return (
        events.select("user_id", F.inline(deltas))
        .groupBy("user_id", "at")
        .agg(F.sum("step").alias("step"))
        .transform(running_sum, F.col("step"), ["user_id"], ["at"], "open_rows")
        .groupBy("user_id")
        .agg(F.max("open_rows").alias(output_col))
    )


def suspect_users(
    spark: SparkSession, source_dir: str, per_minute: int = 30, hours_per_day: int = 20
) -> DataFrame:
    """Find likely bots by their peak searches per minute or active hours per day."""
    searches = drop_undated(drop_null_users(read_searches(spark, source_dir)))
    meets_hours_threshold = F.col("peak_day_hours") >= hours_per_day
    # A minute overlaps at most two clock hours, so one of them has at least half of its searches.
    # Filter out users without such an hour before the more expensive exact count.
    may_meet_rate_threshold = F.col("peak_hour") * 2 >= per_minute
    candidates = checkpoint(
        searches.groupBy(
            "user_id",
            utc_date("created_at").alias("day"),
            time_bucket("created_at", HOUR),
        )
        .count()
        .groupBy("user_id", "day")
        .agg(
            F.sum("count").alias("searches"),
            F.max("count").alias("peak_hour"),
            F.count("*").alias("hours"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("searches").alias("num_searches"),
            F.max("peak_hour").alias("peak_hour"),
            F.max("hours").cast("int").alias("peak_day_hours"),
        )
        .where(meets_hours_threshold | may_meet_rate_threshold)
    )
    candidate_searches = skew_join(searches, candidates, ["user_id"], "left_semi")
    return (
        candidates.join(
            compute_max_rolling_count(candidate_searches, MINUTE, "peak_minute"),
            "user_id",
        )
        .where(meets_hours_threshold | (F.col("peak_minute") >= per_minute))
        .transform(flag_listed, read_exclusions(spark, source_dir))
        .select("user_id", "num_searches", "peak_minute", "peak_day_hours", "is_listed")
    )


def suspect_user_impact(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = PERIOD_END,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare a run's trend rankings with and without suspect users.

    Returns one row per n-gram in either ranking. Rank and score are null where it is absent.
    """
    logs = filter_logs_for_live_run(read_logs(spark, source_dir), as_of, settings)
    suspects = checkpoint(suspect_users(spark, source_dir).select("user_id"))

    def compute_rankings(excluded: DataFrame) -> DataFrame:
        ranked = rank_trends(
            build_attributed_searches(logs._replace(excluded=excluded)), settings
        )
        return ranked.select("ngram", "rank", "engagement_score")

    filtered_rankings = compute_rankings(logs.excluded.union(suspects))
    without_suspects = filtered_rankings.toDF(
        "ngram", "rank_without_suspects", "score_without_suspects"
    )
    return compute_rankings(logs.excluded).join(without_suspects, "ngram", "full")
