"""Entry points and preset configurations for a single run of the trend job."""

import hashlib
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.digest import trend_digest
from trendloom.operators.quality import require_quality
from trendloom.operators.ranking import top_k
from trendloom.operators.trends import trending_ngrams
from trendloom.period import PERIOD_END, as_utc
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import read_logs_for_runs
from trendloom.sources.outbox import Outbox
from trendloom.sources.scratch import new_scratch_path
from trendloom.sources.trend_tables import read_trends, write_trends
from trendloom.stop_words import STOP_WORDS

TOP_50_SETTINGS = TrendSettings(top_k=50)
WEEKLY_TRIGRAM_SETTINGS = TrendSettings(
    ngrams_n=3, lookback_hours=168, top_k=200, top_k_display=5
)
TWO_WEEK_UNIGRAM_SETTINGS = TrendSettings(
    ngrams_n=1,
    lookback_hours=336,
    top_k=500,
    attribution_lookback_hours=672,
    click_out_multiplier=0.5,
    saved_item_multiplier=4,
    image_area_multiplier=1.5,
    minimum_token_length=3,
    stop_words=(*STOP_WORDS, "test", "demo", "debug"),
)


class RunResult(NamedTuple):
    """The stored outputs of a run: its trend table and its single-row digest."""

    trends: DataFrame
    digest: DataFrame


def run_outbox(spark: SparkSession, warehouse: str) -> Outbox:
    """Return the outbox for per-run digests. ``run_key`` identifies a run's time and settings."""
    return Outbox(spark, warehouse, "runs", "table_name string, run_key string")


def build_trends_table(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: datetime = PERIOD_END,
    settings: TrendSettings = TOP_50_SETTINGS,
) -> DataFrame:
    """Build a trend table from the raw sources, validate it, write it and read it back.

    A failed quality check raises ``QualityError`` and leaves the previous table in place.
    """
    warehouse = warehouse or new_scratch_path(spark)
    logs = read_logs_for_runs(spark, source_dir, settings, as_of)
    write_trends(
        trending_ngrams(logs, as_of, settings),
        warehouse,
        settings,
        check=require_quality,
    )
    return read_trends(spark, warehouse, settings)


def run_trend_job(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: datetime | None = None,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> RunResult:
    """Build the trend table for ``as_of`` (default: now), then post a digest of its top rows.

    Nothing is posted if the build or a quality check fails, and retries do not post duplicates.
    """
    warehouse = warehouse or new_scratch_path(spark)
    as_of = as_utc(as_of or datetime.now(UTC))
    trends_df = build_trends_table(spark, source_dir, warehouse, as_of, settings)

    run_key = f"{as_of.isoformat()}/{hashlib.sha256(repr(settings).encode()).hexdigest()[:12]}"
    digest_df = trend_digest(
        top_k(trends_df, settings.top_k_display), settings
    ).withColumns({"table_name": F.lit(settings.table_name), "run_key": F.lit(run_key)})
    outbox = run_outbox(spark, warehouse)
    outbox.post(digest_df)
    return RunResult(
        trends_df, outbox.read().where(F.col("run_key") == run_key).drop("run_key")
    )


def scheduled_trends_digest(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Run the nightly job: write the day's top 100 bigrams and return a digest of the top ten."""
    return run_trend_job(spark, source_dir, warehouse, as_of).digest


def weekly_trigram_run(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Write and return the week's top 200 trigrams, and post a digest of the top five."""
    return run_trend_job(
        spark, source_dir, warehouse, as_of, WEEKLY_TRIGRAM_SETTINGS
    ).trends


def custom_settings_trends(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Write and return the top 500 unigrams over two weeks, weighting saves well above clicks."""
    return build_trends_table(
        spark, source_dir, warehouse, as_of, TWO_WEEK_UNIGRAM_SETTINGS
    )
