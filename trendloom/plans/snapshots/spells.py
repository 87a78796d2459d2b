"""Track streaks: periods of consecutive days in which a phrase stayed in the ranking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.period import DAY, FIRST_RUN_DATE, LAST_RUN_DATE, date_range
from trendloom.plans.snapshots.daily import build_snapshots
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import read_logs
from trendloom.sources.scratch import checkpoint, new_scratch_path
from trendloom.sources.tables import StoredTable

STREAK_SCHEMA = (
    "ngram string, first_date date, last_date date, num_days int, best_rank int, best_date date, "
    "is_current boolean"
)


def update_streaks(
    streaks: DataFrame, snapshots: DataFrame, through: date
) -> DataFrame:
    """Merge newer snapshots into ``streaks``, extending, closing and opening streaks as needed."""
    single_day_streaks = snapshots.select(
        "ngram",
        F.col("as_of_date").alias("first_date"),
        F.col("as_of_date").alias("last_date"),
        F.col("rank").alias("best_rank"),
        F.col("as_of_date").alias("best_date"),
    )
    # A phrase has at most one row per date, so its window partition is small.
    ordered_window = Window.partitionBy("ngram").orderBy("first_date")
    follows_gap = F.datediff("first_date", F.lag("last_date").over(ordered_window)) > 1
    merged_streaks = (
        streaks.where("is_current")
        .select(single_day_streaks.columns)
        .unionByName(single_day_streaks)
        .withColumn("follows_gap", follows_gap)
        .withColumn("spell", F.count_if("follows_gap").over(ordered_window))
        .groupBy("ngram", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min("best_rank").alias("best_rank"),
            F.min_by("best_date", F.struct("best_rank", "best_date")).alias(
                "best_date"
            ),
        )
        .withColumn("num_days", F.datediff("last_date", "first_date") + 1)
        .withColumn("is_current", F.col("last_date") == through)
    )
    return streaks.where(~F.col("is_current")).unionByName(merged_streaks.drop("spell"))


def merge_snapshots_into_streaks(
    table: StoredTable, snapshots: DataFrame, through: date
) -> None:
    """Incrementally merge snapshots up to and including ``through`` into the streak table.

    The table version is the ordinal of the last merged date.
    """
    new_snapshots = snapshots.where(F.col("as_of_date") <= through)
    if merged_through := table.last_version():
        new_snapshots = new_snapshots.where(
            F.col("as_of_date") > date.fromordinal(merged_through)
        )
    table.replace(
        update_streaks(table.read(), new_snapshots, through),
        version=through.toordinal(),
    )


def trend_rank_history(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    first_date: date = FIRST_RUN_DATE,
    last_date: date = LAST_RUN_DATE,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the streak table through the day before ``last_date``, then merge ``last_date``."""
    path = f"{warehouse or new_scratch_path(spark)}/{settings.table_name}_spells"
    table = StoredTable(spark, path, STREAK_SCHEMA)
    if merged_through := table.last_version():
        first_date = date.fromordinal(merged_through) + DAY
    if run_dates := date_range(first_date, last_date):
        snapshots = checkpoint(
            build_snapshots(read_logs(spark, source_dir), run_dates, settings)
        )
        merge_snapshots_into_streaks(table, snapshots, through=last_date - DAY)
        merge_snapshots_into_streaks(table, snapshots, through=last_date)
    return table.read()
