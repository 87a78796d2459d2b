"""Recover the nightly job's outputs after interrupted or missed runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.digest import build_digest_header, trend_digests
from trendloom.period import DAY, LAST_RUN_DATE, date_range, midnight
from trendloom.plans.snapshots.daily import daily_snapshots, store_snapshots
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import read_logs_for_runs
from trendloom.sources.outbox import Outbox
from trendloom.sources.progress import ProgressTracker
from trendloom.sources.scratch import new_scratch_path
from trendloom.sources.trend_tables import history_table, publish_view, write_trends


class NightlyRunner:
    """Restartable runner for the nightly job.

    Writes each date's snapshot to the history table, publishes the latest as the current table,
    and posts each date's digest. If ``database`` is set, the current table is also exposed there
    as a view with the same name.

    Progress is recorded only after a step's write commits. A failure in between reruns the step,
    which is idempotent: snapshots are overwritten, and the outbox deduplicates by date.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse: str,
        settings: TrendSettings = DEFAULT_SETTINGS,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.warehouse = warehouse
        self.settings = settings
        self.database = database
        self.history = history_table(spark, warehouse, settings)
        self.outbox = Outbox(spark, warehouse, settings.table_name, "as_of_date date")
        self.stored = ProgressTracker(
            spark, f"{warehouse}/progress/{settings.table_name}/stored"
        )
        self.served = ProgressTracker(
            spark, f"{warehouse}/progress/{settings.table_name}/served"
        )
        self.posted = ProgressTracker(
            spark, f"{warehouse}/progress/{settings.table_name}/posted"
        )

    def catch_up(self, run_dates: Sequence[date]) -> DataFrame:
        """Run all pending steps for the given dates and return the outbox contents."""
        self.store_tables(run_dates)
        self._serve_newest_night()
        self._post_digests(run_dates)
        return self.outbox.read()

    def store_tables(self, run_dates: Sequence[date]) -> None:
        """Build, validate and write snapshots for pending dates in a single pass over the logs."""
        if pending_dates := self.stored.pending(run_dates):
            run_time_range = midnight(min(pending_dates)), midnight(max(pending_dates))
            logs = read_logs_for_runs(
                self.spark, self.source_dir, self.settings, *run_time_range
            )
            store_snapshots(logs, pending_dates, self.history, self.settings)
            self.stored.record(pending_dates)

    def _serve_newest_night(self) -> None:
        if not (latest_date := self.stored.latest()):
            return
        if self.served.pending([latest_date]):
            write_trends(
                self.history.read_partitions([(latest_date,)]),
                self.warehouse,
                self.settings,
            )
            self.served.record([latest_date])
        if self.database:
            publish_view(self.spark, self.warehouse, self.settings, self.database)

    def _post_digests(self, run_dates: Sequence[date]) -> None:
        if pending_dates := self.posted.pending(run_dates):
            headers_df = self.spark.range(1).select(
                F.explode(F.lit(pending_dates)).alias("as_of_date"),
                build_digest_header(self.settings).alias("header"),
            )
            display_df = self.history.read().where(
                F.col("as_of_date").isin(pending_dates)
                & (F.col("rank") <= self.settings.top_k_display)
            )
            self.outbox.post(trend_digests(display_df, headers_df, ["as_of_date"]))
            self.posted.record(pending_dates)


def resume_missed_runs(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    first_date: date = LAST_RUN_DATE - 4 * DAY,
    stopped_on: date = LAST_RUN_DATE - 2 * DAY,
    last_date: date = LAST_RUN_DATE,
) -> DataFrame:
    """Simulate an interruption and restart, and return the outbox with one digest per date.

    The first attempt stops after writing the ``stopped_on`` snapshot but before posting its
    digest. The second resumes using only the state persisted in the warehouse.
    """
    warehouse = warehouse or new_scratch_path(spark)
    interrupted_runner = NightlyRunner(spark, source_dir, warehouse)
    interrupted_runner.store_tables(date_range(first_date, stopped_on))
    interrupted_runner.catch_up(date_range(first_date, stopped_on - DAY))
    return NightlyRunner(spark, source_dir, warehouse).catch_up(
        date_range(first_date, last_date)
    )


def serve_nightly_table(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    database: str = "default",
    first_date: date = LAST_RUN_DATE - 3 * DAY,
    restarted_after: date = LAST_RUN_DATE - 2 * DAY,
    last_date: date = LAST_RUN_DATE,
) -> DataFrame:
    """Return the current table's rows, read by catalog name, after each of three passes.

    The job runs through ``restarted_after``, a restart catches up to ``last_date``, and a
    backfill then adds the day before ``first_date``, which must not roll back the current table.
    """
    warehouse = warehouse or new_scratch_path(spark)

    def run_schedule(end_date: date) -> None:
        runner = NightlyRunner(spark, source_dir, warehouse, database=database)
        runner.catch_up(date_range(first_date, end_date))

    def read_current_view(pass_number: int) -> DataFrame:
        # The view is resolved immediately, to a directory that later passes do not modify.
        current_df = spark.table(f"{database}.{DEFAULT_SETTINGS.table_name}")
        return current_df.select(F.lit(pass_number).alias("pass_number"), "*")

    run_schedule(restarted_after)
    first_pass_df = read_current_view(1)
    run_schedule(last_date)
    second_pass_df = read_current_view(2)
    daily_snapshots(spark, source_dir, warehouse, first_date - DAY, first_date - DAY)
    return first_pass_df.union(second_pass_df).union(read_current_view(3))
