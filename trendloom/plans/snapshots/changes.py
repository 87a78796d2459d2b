"""Changes in daily snapshots: day-over-day movement and restatements for late-arriving data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import utc_date
from trendloom.operators.trends import replay_trends, assign_logs_to_runs
from trendloom.period import (
    DAY,
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    Cadence,
    as_utc,
    date_range,
)
from trendloom.plans.snapshots.daily import (
    overwrite_snapshots,
    make_visibility_predicate,
    build_snapshots,
)
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import Logs, read_logs
from trendloom.sources.progress import ProgressTracker
from trendloom.sources.scratch import checkpoint, new_scratch_path, temporary
from trendloom.sources.trend_tables import history_table


def compare_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new rank and score per date and phrase; null for a missing side."""

    def prefix_columns(rankings: DataFrame, prefix: str) -> DataFrame:
        return rankings.select(
            "as_of_date",
            "ngram",
            F.col("rank").alias(f"{prefix}_rank"),
            F.col("engagement_score").alias(f"{prefix}_score"),
        )

    return prefix_columns(old, "old").join(
        prefix_columns(new, "new"), ["as_of_date", "ngram"], "full"
    )


def trend_movers(
    spark: SparkSession,
    source_dir: str,
    first_date: date = FIRST_RUN_DATE + DAY,
    last_date: date = LAST_RUN_DATE,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify each phrase's day-over-day rank movement as new, out, up, down or same."""
    run_dates = date_range(first_date - DAY, last_date)
    snapshots = checkpoint(
        build_snapshots(read_logs(spark, source_dir), run_dates, settings)
    )
    previous_snapshots = snapshots.withColumn("as_of_date", F.date_add("as_of_date", 1))
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "new")
        .when(new_rank.isNull(), "out")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return (
        compare_rankings(previous_snapshots, snapshots)
        .where(F.col("as_of_date").between(first_date, last_date))
        .select(
            "as_of_date",
            "ngram",
            movement.alias("movement"),
            new_rank.alias("rank"),
            old_rank.alias("previous_rank"),
            F.col("new_score").alias("engagement_score"),
            F.col("old_score").alias("previous_score"),
        )
    )


def find_run_dates_with_late_data(assigned_logs: Logs) -> list[date]:
    """Return the run dates whose windows contain a row that arrived at or after the run time."""
    late_logs = assigned_logs.where(F.col("arrived_at") >= F.col("as_of"))
    run_times = late_logs.searches.select("as_of").union(
        late_logs.conversions.select("as_of")
    )
    return [
        run_date
        for (run_date,) in run_times.select(utc_date("as_of")).distinct().collect()
    ]


def restate_late_snapshots(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    first_date: date = FIRST_RUN_DATE,
    last_date: date = LAST_RUN_DATE,
    settings: TrendSettings = DEFAULT_SETTINGS,
    restated_at: datetime | None = None,
) -> DataFrame:
    """Rebuild the stored snapshots affected by late-arriving data and return the changed rows.

    A date missing from the history table is first backfilled as originally published, using only
    the rows that arrived before its midnight run. Pass the time of the previous restatement as
    ``restated_at`` to skip the dates it covered that have received no new data since.
    """
    logs = read_logs(spark, source_dir)
    warehouse = warehouse or new_scratch_path(spark)
    history = history_table(spark, warehouse, settings)
    # An empty snapshot writes no partition, so backfilled dates are also tracked separately.
    tracker = ProgressTracker(
        spark, f"{warehouse}/progress/{settings.table_name}/built_as_published"
    )
    partitions = history.loads_per_partition()
    pending_dates = tracker.pending(date_range(first_date, last_date))
    missing_dates = [
        run_date
        for run_date in pending_dates
        if (run_date.isoformat(),) not in partitions
    ]

    is_unprocessed = (
        F.col("arrived_at") >= as_utc(restated_at) if restated_at else F.lit(True)
    )
    is_unprocessed |= utc_date("as_of").isin(missing_dates)
    runs = Cadence.nightly(first_date, last_date)
    affected_dates = find_run_dates_with_late_data(
        assign_logs_to_runs(logs, runs, settings).where(is_unprocessed)
    )

    published = history.read()
    if missing_dates or affected_dates:
        variants = [
            make_visibility_predicate(missing_dates, late_rows=False),
            make_visibility_predicate(affected_dates),
        ]
        ranked = replay_trends(logs, runs, settings, variants)
        with temporary(ranked.withColumn("as_of_date", utc_date("as_of"))) as snapshots:
            is_restated = F.col("variant") == 1
            if missing_dates:
                overwrite_snapshots(
                    history, snapshots.where(~is_restated), missing_dates
                )
                tracker.record(missing_dates)
                published = history.read()
            if affected_dates:
                overwrite_snapshots(
                    history, snapshots.where(is_restated), affected_dates
                )

    has_changed = (F.col("old_rank") != F.col("new_rank")) | (
        F.col("old_score") != F.col("new_score")
    )
    change = (
        F.when(F.col("old_rank").isNull(), "entered")
        .when(F.col("new_rank").isNull(), "left")
        .when(has_changed, "changed")
    )
    is_affected = F.col("as_of_date").isin(affected_dates)
    return (
        compare_rankings(
            published.where(is_affected), history.read().where(is_affected)
        )
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "as_of_date",
            "ngram",
            "change",
            "old_rank",
            "new_rank",
            "old_score",
            "new_score",
        )
    )
