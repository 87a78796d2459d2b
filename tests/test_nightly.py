"""Test the trend job's warehouse output, including after failures, retries and restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_results_equal, sorted_rows
from trendloom.operators.quality import QualityError
from trendloom.period import date_range
from trendloom.plans.nightly import job
from trendloom.plans.nightly.grid import trend_table_grid
from trendloom.plans.nightly.recovery import NightlyRunner
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.progress import ProgressTracker
from trendloom.sources.trend_tables import read_trends, write_trends

NIGHTS = date_range(date(2024, 1, 27), date(2024, 1, 31))


def test_runs_share_warehouse_and_retry_is_idempotent(spark, example_dir, warehouse):
    digest = job.scheduled_trends_digest(spark, example_dir, warehouse)
    nightly_table = read_trends(spark, warehouse, DEFAULT_SETTINGS)
    job.weekly_trigram_run(spark, example_dir, warehouse)
    assert_results_equal(
        job.scheduled_trends_digest(spark, example_dir, warehouse), digest
    )
    assert_results_equal(read_trends(spark, warehouse, DEFAULT_SETTINGS), nightly_table)

    header = F.substring_index("message", "\n", 1)
    assert sorted_rows(
        job.run_outbox(spark, warehouse).read().select("table_name", header)
    ) == [
        (
            "trends_2grams_24h_top100",
            "💅🏻 *Top 10 Search Trends over the last 24 hours*",
        ),
        ("trends_3grams_168h_top200", "💅🏻 *Top 5 Search Trends over the last 7 days*"),
    ]
    assert Path(warehouse, "trends_3grams_168h_top200").is_dir()


def test_failed_quality_check_preserves_table_and_skips_digest(
    spark, example_dir, warehouse, monkeypatch
):
    valid_trends = job.build_trends_table(
        spark, example_dir, warehouse, settings=DEFAULT_SETTINGS
    )
    monkeypatch.setattr(
        job, "trending_ngrams", lambda *_: valid_trends.union(valid_trends)
    )
    with pytest.raises(QualityError, match="'repeated_ngrams': 7"):
        job.scheduled_trends_digest(spark, example_dir, warehouse)
    assert_results_equal(read_trends(spark, warehouse, DEFAULT_SETTINGS), valid_trends)
    assert sorted_rows(job.run_outbox(spark, warehouse).read()) == []


def test_read_trends_raises_on_missing_table_or_null_field(
    spark, example_dir, warehouse
):
    with pytest.raises(FileNotFoundError):
        read_trends(spark, warehouse, DEFAULT_SETTINGS)
    trends = job.build_trends_table(spark, example_dir)
    write_trends(
        trends.withColumn("num_save_events", F.lit(None)), warehouse, DEFAULT_SETTINGS
    )
    with pytest.raises(Exception, match="without num_save_events"):
        read_trends(spark, warehouse, DEFAULT_SETTINGS).collect()


def test_grid_overwrites_table_with_empty_result(
    spark, example_dir, empty_dir, warehouse
):
    assert sorted_rows(
        trend_table_grid(spark, example_dir, warehouse, sizes=[1, 3], lookbacks=[6])
    )
    trend_table_grid(spark, empty_dir, warehouse, sizes=[3], lookbacks=[6])
    assert (
        sorted_rows(
            read_trends(spark, warehouse, TrendSettings(ngrams_n=3, lookback_hours=6))
        )
        == []
    )
    assert sorted_rows(
        read_trends(spark, warehouse, TrendSettings(ngrams_n=1, lookback_hours=6))
    )


@pytest.mark.parametrize("step", ["stored", "posted"])
def test_restart_after_unrecorded_step_creates_no_duplicates(
    spark, awkward_dir, warehouse, step
):
    class FailingProgressTracker(ProgressTracker):
        def record(self, dates):
            super().record(dates[:2])
            raise InterruptedError

    failing_runner = NightlyRunner(spark, awkward_dir, warehouse)
    setattr(
        failing_runner,
        step,
        FailingProgressTracker(spark, getattr(failing_runner, step).folder),
    )
    with pytest.raises(InterruptedError):
        failing_runner.catch_up(NIGHTS)

    outbox = NightlyRunner(spark, awkward_dir, warehouse).catch_up(NIGHTS)
    assert_matches_sql(outbox, awkward_dir, "resume_missed_runs")


def test_runner_serves_latest_snapshot(spark, example_dir, warehouse):
    runner = NightlyRunner(spark, example_dir, warehouse, database="default")
    for run_date, num_rows in ((NIGHTS[-2], 1), (NIGHTS[-1], 7), (NIGHTS[0], 7)):
        runner.catch_up([run_date])
        catalog_table = spark.table(DEFAULT_SETTINGS.table_name)
        assert (
            catalog_table.count()
            == read_trends(spark, warehouse, DEFAULT_SETTINGS).count()
            == num_rows
        )
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{warehouse}/{DEFAULT_SETTINGS.table_name}")


def test_catch_up_skips_completed_runs(spark, example_dir, warehouse, tmp_path):
    outbox = NightlyRunner(spark, example_dir, warehouse).catch_up(NIGHTS)
    runner_without_sources = NightlyRunner(spark, str(tmp_path / "gone"), warehouse)
    assert_results_equal(runner_without_sources.catch_up(NIGHTS), outbox)
