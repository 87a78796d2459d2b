"""Source freshness checks and ingestion delay metrics for the event logs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.times import elapsed, next_run_time, run_times, utc_date
from trendloom.operators.joins import skew_join
from trendloom.operators.ordered import running_sum
from trendloom.operators.searches import drop_undated
from trendloom.period import FIRST_DAY, HOUR, PERIOD_END, Cadence, midnight
from trendloom.sources.logs import read_events
from trendloom.sources.schemas import EVENT_LOGS
from trendloom.sources.scratch import checkpoint

WARN_HOURS = 12
ERROR_HOURS = 24
POST_PERIOD_CHECKS = Cadence(PERIOD_END, PERIOD_END + 36 * HOUR, 6 * HOUR)
HOURLY_CHECKS = Cadence(midnight(FIRST_DAY) + HOUR, PERIOD_END, HOUR)
DELAY_PERCENTILES = {"median_delay": 50, "p99_delay": 99}
# Log-scale buckets are about 2% wide, so roughly 3,000 of them cover every possible delay.
BUCKET_WIDTH = 0.02


def grade_freshness(
    checks: DataFrame, warn_hours: float, error_hours: float
) -> DataFrame:
    """Add the ``age_hours`` of ``newest_created_at`` at ``checked_at``, and a ``status``.

    The age must strictly exceed a threshold to breach it. A log with no dated rows is an error.
    """
    age = elapsed("newest_created_at", "checked_at", HOUR)
    status = (
        F.when(age.isNull() | (age > error_hours), "error")
        .when(age > warn_hours, "warn")
        .otherwise("pass")
    )
    return checks.withColumns({"age_hours": age, "status": status})


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    checks: Cadence = POST_PERIOD_CHECKS,
    warn_hours: float = WARN_HOURS,
    error_hours: float = ERROR_HOURS,
) -> DataFrame:
    """Report the age of each log's latest row at each check time. The exclusion list is exempt."""
    latest_per_source = (
        read_events(spark, source_dir)
        .groupBy("source")
        .agg(F.max("created_at").alias("newest_created_at"))
    )
    source_checks = _build_check_grid(spark, checks).join(
        latest_per_source, "source", "left"
    )
    return grade_freshness(source_checks, warn_hours, error_hours)


def freshness_history(
    spark: SparkSession,
    source_dir: str,
    checks: Cadence = HOURLY_CHECKS,
    warn_hours: float = WARN_HOURS,
    error_hours: float = ERROR_HOURS,
) -> DataFrame:
    """Replay past freshness checks, using only the rows loaded by each check time."""
    newly_loaded = (
        read_events(spark, source_dir)
        .where(F.col("arrived_at") <= checks.last)
        .groupBy("source", next_run_time(checks, "arrived_at").alias("checked_at"))
        .agg(F.count("*").alias("rows"), F.max("created_at").alias("newest"))
    )
    # After aggregation, each window partition has only one row per check.
    cumulative_window = Window.partitionBy("source").orderBy("checked_at")
    return (
        _build_check_grid(spark, checks)
        .join(newly_loaded, ["source", "checked_at"], "left")
        .select(
            "source",
            "checked_at",
            F.coalesce(F.sum("rows").over(cumulative_window), F.lit(0)).alias(
                "rows_loaded"
            ),
            F.max("newest").over(cumulative_window).alias("newest_created_at"),
        )
        .transform(grade_freshness, warn_hours, error_hours)
        .drop("age_hours")
    )


def arrival_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact percentiles of the ingestion delay in seconds, per log and event date.

    The built-in exact percentile would collect a whole day's delays in one task. Instead, a coarse
    histogram locates the bucket containing each percentile, and only those buckets are sorted.
    """
    bucket_keys = ["source", "event_date", "band"]
    delay = F.col("delay")
    delays = (
        drop_undated(read_events(spark, source_dir))
        .withColumn("event_date", utc_date("created_at"))
        .withColumn("delay", elapsed("created_at", "arrived_at"))
        .withColumn(
            "band", F.floor(F.signum(delay) * F.log1p(F.abs(delay)) / BUCKET_WIDTH)
        )
    )
    buckets = checkpoint(_find_percentile_buckets(delays))
    histogram = checkpoint(
        skew_join(delays, buckets, bucket_keys, "left_semi")
        .groupBy(*bucket_keys, "delay")
        .count()
    )
    cumulative = running_sum(
        histogram, F.col("count"), bucket_keys, ["delay"], "rows_within"
    )
    cumulative_count = F.col("rows_before") + F.col("rows_within")
    percentiles = (
        F.min(F.when(_reaches_percentile(cumulative_count, percent), delay)).alias(name)
        for name, percent in DELAY_PERCENTILES.items()
    )
    return (
        skew_join(cumulative, buckets, bucket_keys)
        .groupBy("source", "event_date", "num_rows", "num_ahead", "num_missed_run")
        .agg(*percentiles, F.max("max_delay").alias("max_delay"))
    )


def _find_percentile_buckets(delays: DataFrame) -> DataFrame:
    """Return the buckets containing a percentile, with their ``rows_before`` and daily totals."""
    histogram = delays.groupBy("source", "event_date", "band").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("delay") < 0).alias("ahead"),
        F.count_if(utc_date("arrived_at") > F.col("event_date")).alias("missed_run"),
        F.max("delay").alias("longest"),
    )
    day_window = Window.partitionBy("source", "event_date")
    rows_before = F.col("rows_before")
    row_count = F.col("rows")
    contains_percentile = (
        _reaches_percentile(rows_before + row_count, percent)
        & ~_reaches_percentile(rows_before, percent)
        for percent in DELAY_PERCENTILES.values()
    )
    return histogram.withColumns(
        {
            "rows_before": F.sum(row_count).over(day_window.orderBy("band"))
            - row_count,
            "num_rows": F.sum(row_count).over(day_window),
            "num_ahead": F.sum("ahead").over(day_window),
            "num_missed_run": F.sum("missed_run").over(day_window),
            "max_delay": F.max("longest").over(day_window),
        }
    ).where(reduce(or_, contains_percentile))


def _reaches_percentile(cumulative_count: Column, percent: int) -> Column:
    return cumulative_count * 100 >= F.col("num_rows") * percent


def _build_check_grid(spark: SparkSession, checks: Cadence) -> DataFrame:
    """Return one row per log and check time, so that logs with no events are still reported."""
    sources = spark.range(1).select(F.explode(F.lit(list(EVENT_LOGS))).alias("source"))
    return sources.withColumn("checked_at", F.explode(run_times(checks)))
