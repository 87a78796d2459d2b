"""Approximate distinct users per n-gram with HyperLogLog sketches, avoiding a shuffle by user."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import has_conversions
from trendloom.functions.times import utc_date
from trendloom.operators.phrases import explode_ngrams
from trendloom.operators.searches import filter_by_date_range
from trendloom.period import DAY, FIRST_DAY, LAST_DAY, date_range
from trendloom.plans.history.tables import clean_searches, search_identities
from trendloom.sources.scratch import new_scratch_path
from trendloom.sources.tables import StoredTable

# 2**13 registers give a standard error near 1.1% in at most 8 kB. Low-cardinality sketches take a
# few bytes and are almost exact.
LOG_REGISTERS = 13
SKETCH_SCHEMA = "search_date date, ngram string, users binary"


def user_sketch() -> Column:
    """Return an aggregate expression that builds an HLL sketch of a group's user IDs."""
    # Hash first, because the sketch ignores the empty string, which is a valid user ID.
    return F.hll_sketch_agg(F.xxhash64("user_id"), LOG_REGISTERS)


def approx_trend_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every bigram with a conversion, using exact weights and approximate user counts."""
    return (
        explode_ngrams(search_identities(spark, source_dir).where(has_conversions()))
        .groupBy("ngram")
        .agg(
            F.sum("engagement_weight").alias("total_weight"),
            F.hll_sketch_estimate(user_sketch()).alias("approx_users"),
        )
        .withColumn("approx_score", F.col("total_weight") * F.col("approx_users"))
    )


def estimate_rolling_reach(
    sketches: DataFrame, first_date: date, last_date: date, days: int
) -> DataFrame:
    """Merge daily sketches to estimate reach over the ``days`` days ending on each ``end_date``."""
    end_dates = F.sequence("search_date", F.date_add("search_date", days - 1))
    return (
        sketches.where(
            F.col("search_date").between(first_date - (days - 1) * DAY, last_date)
        )
        .withColumn("end_date", F.explode(end_dates))
        .where(F.col("end_date").between(first_date, last_date))
        .groupBy("end_date", "ngram")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_rolling_reach(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    first_date: date = FIRST_DAY + 6 * DAY,
    last_date: date = LAST_DAY,
    days: int = 7,
) -> DataFrame:
    """Store a user sketch per bigram and day, then estimate rolling reach from those alone."""
    path = f"{warehouse or new_scratch_path(spark)}/daily_user_sketches"
    table = StoredTable(spark, path, SKETCH_SCHEMA, partition_by=["search_date"])
    lookback_start = first_date - (days - 1) * DAY
    sketches = (
        explode_ngrams(
            filter_by_date_range(
                clean_searches(spark, source_dir), lookback_start, last_date
            )
        )
        .groupBy(utc_date("created_at").alias("search_date"), "ngram")
        .agg(user_sketch().alias("users"))
    )
    table.replace_partitions(
        sketches, [(day,) for day in date_range(lookback_start, last_date)]
    )
    return estimate_rolling_reach(table.read(), first_date, last_date, days)
