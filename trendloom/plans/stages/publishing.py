"""Pipeline stages that validate, write and render a trend table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trendloom.operators.digest import format_trends, trend_digest
from trendloom.operators.quality import (
    check_not_null,
    check_range,
    check_unique,
    quality_gate,
)
from trendloom.operators.ranking import top_k
from trendloom.operators.trends import trending_ngrams
from trendloom.period import PERIOD_END
from trendloom.plans.nightly.job import build_trends_table
from trendloom.plans.past_runs.reporting import top_display_rows
from trendloom.plans.past_runs.validation import run_settings_check
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import read_logs, scan_source
from trendloom.sources.schemas import COUNT_COLUMNS
from trendloom.sources.scratch import new_scratch_path
from trendloom.sources.trend_tables import trend_table, write_trends


def preview_trends(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = PERIOD_END,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute a run's trend table without validating or writing it."""
    return trending_ngrams(read_logs(spark, source_dir), as_of, settings)


def preview_test_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quality check results for a preview of the nightly table."""
    return quality_gate(preview_trends(spark, source_dir))


def preview_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render the digest message that the nightly run would post."""
    return trend_digest(
        top_k(preview_trends(spark, source_dir), DEFAULT_SETTINGS.top_k_display),
        DEFAULT_SETTINGS,
    )


def written_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the nightly table to a scratch warehouse without validation and read it back."""
    warehouse = new_scratch_path(spark)
    write_trends(preview_trends(spark, source_dir), warehouse, DEFAULT_SETTINGS)
    return trend_table(spark, warehouse, DEFAULT_SETTINGS).read()


def reread_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the nightly table in a scratch warehouse and return the stored rows."""
    return build_trends_table(spark, source_dir, settings=DEFAULT_SETTINGS)


def displayed_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows of the stored nightly table that appear in its digest."""
    return top_k(reread_trends(spark, source_dir), DEFAULT_SETTINGS.top_k_display)


def digest_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format the displayed rows of past runs as digest entries, skipping rows with a null count."""
    display_rows = top_display_rows(spark, source_dir).dropna(subset=COUNT_COLUMNS)
    return format_trends(display_rows).select("run_id", "rank", "entry")


def window_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the digest's lookback window label for each past run; null for an invalid run."""
    runs = run_settings_check(spark, source_dir)
    return runs.select("run_id", "lookback_hours", "lookback_label")


def duplicate_ngrams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the phrases stored more than once within a past run."""
    return check_unique(
        scan_source(spark, source_dir, "stored_trends"), "ngram", by=["run_id"]
    )


def incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows from past runs with a null phrase or score."""
    stored_trends = scan_source(spark, source_dir, "stored_trends")
    return check_not_null(
        stored_trends, "ngram", "engagement_score", "normalized_score"
    )


def out_of_range_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows from past runs with a normalized score outside [0, 1]."""
    return check_range(
        scan_source(spark, source_dir, "stored_trends"), "normalized_score", 0, 1
    )
