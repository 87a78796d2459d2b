"""Trend momentum: burst detection, emerging bigrams and time-decayed scores."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.scores import image_factor, is_converted, row_weight
from trendloom.functions.times import elapsed
from trendloom.operators.phrases import daily_distinct_users, explode_ngrams
from trendloom.operators.ranking import first_rows
from trendloom.operators.searches import filter_by_date_range
from trendloom.period import DAY, LAST_DAY, PERIOD_END, RECENT_START, as_utc
from trendloom.plans.history.tables import attributed_searches, clean_searches
from trendloom.sources.scratch import checkpoint


def ngram_bursts(
    spark: SparkSession,
    source_dir: str,
    first_date: date = LAST_DAY - 6 * DAY,
    last_date: date = LAST_DAY,
    baseline_days: int = 7,
    min_users: int = 5,
    min_ratio: int = 3,
) -> DataFrame:
    """Find days when a bigram's user count is at least ``min_ratio`` times its trailing average.

    Days without searches count as zero in the baseline. The standard deviation is floored at 1 so
    that a flat baseline does not produce an unbounded z-score.
    """
    searches = filter_by_date_range(
        clean_searches(spark, source_dir), first_date - baseline_days * DAY, last_date
    )
    num_users = F.col("num_users")
    total = F.col("total")
    sum_squares = F.col("squares")
    # The window's input has one row per bigram and day.
    baseline_window = (
        Window.partitionBy("ngram")
        .orderBy(F.unix_date("search_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = total / baseline_days
    variance = (sum_squares * baseline_days - F.pow(total, 2)) / baseline_days**2
    return (
        daily_distinct_users(searches)
        .withColumn(
            "total", F.coalesce(F.sum(num_users).over(baseline_window), F.lit(0))
        )
        .withColumn(
            "squares",
            F.coalesce(F.sum(F.pow(num_users, 2)).over(baseline_window), F.lit(0)),
        )
        .where(F.col("search_date") >= first_date)
        .where(
            (num_users >= min_users) & (num_users * baseline_days >= total * min_ratio)
        )
        .select(
            "search_date",
            "ngram",
            num_users,
            baseline.alias("baseline"),
            ((num_users - baseline) / F.sqrt(F.greatest(variance, F.lit(1.0)))).alias(
                "z_score"
            ),
        )
    )


def emerging_ngrams(
    spark: SparkSession, source_dir: str, since: datetime = RECENT_START
) -> DataFrame:
    """Find bigrams first searched at or after ``since`` that have at least three distinct users."""
    adoptions = checkpoint(
        explode_ngrams(clean_searches(spark, source_dir))
        # Any search before the cutoff disqualifies a bigram, so earlier rows share a null user key.
        .groupBy(
            "ngram", F.when(F.col("created_at") >= as_utc(since), F.col("user_id"))
        )
        .agg(F.min("created_at").alias("adopted_at"))
        .select("ngram", "adopted_at")
    )
    new_ngrams = (
        adoptions.groupBy("ngram")
        .agg(
            F.min("adopted_at").alias("first_seen_at"), F.count("*").alias("num_users")
        )
        .where(F.col("first_seen_at") >= as_utc(since))
    )
    third_adoptions = first_rows(adoptions, 3, ["ngram"], ["adopted_at"]).where(
        "rank = 3"
    )
    return new_ngrams.join(third_adoptions, "ngram").select(
        "ngram",
        "first_seen_at",
        F.col("adopted_at").alias("third_user_at"),
        "num_users",
    )


def decayed_trends(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = PERIOD_END,
    half_life: timedelta = DAY,
) -> DataFrame:
    """Score bigrams with exponential time decay instead of a fixed lookback window."""
    half_lives = F.greatest(
        elapsed("created_at", F.lit(as_utc(as_of)), half_life), F.lit(0.0)
    )
    return (
        attributed_searches(spark, source_dir)
        .where(is_converted())
        .withColumn("weight", row_weight() * image_factor() * F.pow(0.5, half_lives))
        .transform(explode_ngrams)
        .groupBy("ngram")
        .agg(
            F.sum("weight").alias("decayed_weight"),
            F.count_distinct("user_id").alias("num_converting_users"),
        )
        .withColumn(
            "decayed_score", F.col("decayed_weight") * F.col("num_converting_users")
        )
    )
