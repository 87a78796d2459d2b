"""Replay many runs in one job, replicating each log row only to the runs it is visible to."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import utc_date
from trendloom.operators.quality import require_quality
from trendloom.operators.searches import VisibilityPredicate
from trendloom.operators.trends import replay_trends
from trendloom.period import (
    FIRST_RUN_DATE,
    HOUR,
    LAST_RUN_DATE,
    PERIOD_END,
    Cadence,
    date_range,
    midnight,
)
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import Logs, read_logs_for_runs
from trendloom.sources.schemas import SCORED_COLUMNS, TREND_COLUMNS
from trendloom.sources.scratch import new_scratch_path
from trendloom.sources.tables import StoredTable
from trendloom.sources.trend_tables import history_table

EVERY_SIX_HOURS = Cadence(midnight(FIRST_RUN_DATE), PERIOD_END, 6 * HOUR)
TOP_10_SETTINGS = TrendSettings(top_k=10)


def make_visibility_predicate(
    run_dates: Sequence[date], late_rows: bool = True
) -> VisibilityPredicate:
    """Build a predicate that makes rows visible only to the midnight runs on ``run_dates``.

    If ``late_rows`` is false, rows must also have arrived before the run time.
    """

    def is_visible(as_of: Column) -> Column:
        is_selected_run = as_of.isin([midnight(run_date) for run_date in run_dates])
        return (
            is_selected_run
            if late_rows
            else is_selected_run & (F.col("arrived_at") < as_of)
        )

    return is_visible


def build_snapshots(
    logs: Logs,
    run_dates: Sequence[date],
    settings: TrendSettings = DEFAULT_SETTINGS,
    late_rows: bool = True,
) -> DataFrame:
    """Build the ranked snapshot for each date's midnight run, keyed by ``as_of_date``.

    If ``late_rows`` is false, each run uses only the rows that arrived before its run time.
    """
    runs = Cadence.nightly(min(run_dates), max(run_dates))
    ranked = replay_trends(
        logs, runs, settings, [make_visibility_predicate(run_dates, late_rows)]
    )
    return ranked.select(utc_date("as_of").alias("as_of_date"), "rank", *TREND_COLUMNS)


def store_snapshots(
    logs: Logs,
    run_dates: Sequence[date],
    history: StoredTable,
    settings: TrendSettings = DEFAULT_SETTINGS,
    late_rows: bool = True,
) -> None:
    """Rebuild ``run_dates`` in the history table, provided each passes the quality checks."""
    overwrite_snapshots(
        history, build_snapshots(logs, run_dates, settings, late_rows), run_dates
    )


def overwrite_snapshots(
    history: StoredTable, snapshots: DataFrame, run_dates: Sequence[date]
) -> None:
    """Overwrite the partitions for ``run_dates``, provided each passes the quality checks."""
    history.replace_partitions(
        snapshots,
        partitions=[(run_date,) for run_date in run_dates],
        check=lambda df: require_quality(df, by=["as_of_date"]),
    )


def daily_snapshots(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    first_date: date = FIRST_RUN_DATE,
    last_date: date = LAST_RUN_DATE,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill and return a date range of the history table. Other dates are left unchanged."""
    history = history_table(spark, warehouse or new_scratch_path(spark), settings)
    logs = read_logs_for_runs(
        spark, source_dir, settings, *map(midnight, (first_date, last_date))
    )
    store_snapshots(logs, date_range(first_date, last_date), history, settings)
    return history.read().where(F.col("as_of_date").between(first_date, last_date))


def intraday_trends(
    spark: SparkSession,
    source_dir: str,
    runs: Cadence = EVERY_SIX_HOURS,
    settings: TrendSettings = TOP_10_SETTINGS,
) -> DataFrame:
    """Return the top phrases in the trailing window of each intraday run."""
    logs = read_logs_for_runs(spark, source_dir, settings, runs.first, runs.last)
    return replay_trends(logs, runs, settings).select("as_of", "rank", *SCORED_COLUMNS)
