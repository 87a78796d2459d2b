"""Build trend tables for multiple configurations in a single pass over the logs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import elapsed
from trendloom.operators.attribution import collapse_searches
from trendloom.operators.phrases import UP_TO_TRIGRAMS, explode_ngrams
from trendloom.operators.quality import require_quality
from trendloom.operators.ranking import top_k
from trendloom.operators.scoring import engagement_score, normalize_scores
from trendloom.operators.trends import (
    build_attributed_searches,
    filter_logs_for_live_run,
)
from trendloom.period import HOUR, PERIOD_END, as_utc
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import Logs, read_logs
from trendloom.sources.scratch import checkpoint, new_scratch_path
from trendloom.sources.trend_tables import read_trends, write_trends

TABLE_KEY = ("lookback_hours", "n")


def compute_trend_grid(
    logs: Logs,
    as_of: datetime,
    sizes: Sequence[int],
    lookbacks: Sequence[int],
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute trends for every combination of n-gram size ``n`` and ``lookback_hours``.

    All tables share the attribution window, so attribution runs once, for the longest lookback,
    and each deduplicated search is tokenized once for all n-gram sizes.
    """
    max_lookback_settings = replace(settings, lookback_hours=max(lookbacks))
    age_hours = elapsed("created_at", F.lit(as_utc(as_of)), HOUR)
    return (
        build_attributed_searches(
            filter_logs_for_live_run(logs, as_of, max_lookback_settings)
        )
        .withColumn("lookback_hours", F.explode(F.lit(list(lookbacks))))
        .where(age_hours <= F.col("lookback_hours"))
        .transform(collapse_searches, ["lookback_hours"])
        .transform(explode_ngrams, sizes, settings)
        .transform(engagement_score, settings, TABLE_KEY)
        .transform(top_k, settings.top_k, TABLE_KEY)
        .transform(normalize_scores, TABLE_KEY)
    )


def trend_table_grid(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: datetime = PERIOD_END,
    sizes: Sequence[int] = UP_TO_TRIGRAMS,
    lookbacks: Sequence[int] = (6, 24, 168),
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the trend table for each n-gram size and lookback, and return their union.

    No table is overwritten unless all of them pass the data quality checks.
    """
    warehouse = warehouse or new_scratch_path(spark)
    settings_grid = [
        replace(settings, ngrams_n=n, lookback_hours=h)
        for n, h in product(sizes, lookbacks)
    ]
    grid_df = checkpoint(
        compute_trend_grid(
            read_logs(spark, source_dir), as_of, sizes, lookbacks, settings
        )
    )
    require_quality(grid_df, TABLE_KEY)

    def publish_table(table_settings: TrendSettings) -> DataFrame:
        trends_df = grid_df.where(
            (F.col("n") == table_settings.ngrams_n)
            & (F.col("lookback_hours") == table_settings.lookback_hours)
        )
        write_trends(trends_df, warehouse, table_settings)
        table_name = F.lit(table_settings.table_name).alias("table_name")
        return read_trends(spark, warehouse, table_settings).select(table_name, "*")

    return reduce(DataFrame.unionByName, map(publish_table, settings_grid))
