"""Batch readers for the search logs, the conversion logs and the exclusion list."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendloom.period import HOUR, as_utc
from trendloom.settings import TrendSettings
from trendloom.sources.schemas import OPTIONAL_COLUMNS, SEARCH_LOGS, SOURCE_SCHEMAS

CATALOG_PREFIX = "catalog:"
# Optional partition column of a log. If present, it must be the UTC date of ``created_at``.
DAY_COLUMN = "event_date"

Scan = Callable[[SparkSession, str, str], DataFrame]


class MissingColumnsError(ValueError):
    """Raised when a source table is missing required columns of its declared schema."""


class Logs(NamedTuple):
    """The raw input of a trend run: unioned searches, unioned conversions and excluded users."""

    searches: DataFrame
    conversions: DataFrame
    excluded: DataFrame

    def where(self, condition: Column) -> "Logs":
        """Filter the searches and conversions by a condition."""
        searches = self.searches.where(condition)
        conversions = self.conversions.where(condition)
        return Logs(searches, conversions, self.excluded)


def scan_source(
    spark: SparkSession, location: str, name: str, days: Column | None = None
) -> DataFrame:
    """Read a source table with its declared schema, failing fast on a schema mismatch.

    ``location`` is a directory containing ``<name>.parquet``, or ``catalog:<database>``. The stored
    schema is validated first because Parquet would read a missing column as all nulls. If the
    table is partitioned by date, the ``days`` predicate is used for partition pruning.
    """
    schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}")
    else:
        df = spark.read.parquet(f"{location}/{name}.parquet")
    actual_columns = set(df.columns)
    if missing := set(schema.names) - actual_columns - OPTIONAL_COLUMNS:
        raise MissingColumnsError(
            f"{name} in {location} lacks {', '.join(sorted(missing))}"
        )
    if days is not None and DAY_COLUMN in actual_columns:
        df = df.where(days)
    return df.to(
        StructType([field for field in schema if field.name in actual_columns])
    )


def align_searches(df: DataFrame, url_column: str, is_image_area: bool) -> DataFrame:
    """Rename a search log's image URL column to the common name and add ``is_image_area``."""
    renamed = df.withColumnRenamed(url_column, "search_image_url")
    return renamed.withColumn("is_image_area", F.lit(is_image_area))


def union_searches(history: DataFrame, area_history: DataFrame) -> DataFrame:
    """Union both search logs without deduplicating."""
    df = align_searches(history, "pin_image_url", is_image_area=False)
    return df.unionByName(
        align_searches(area_history, "original_image_url", is_image_area=True)
    )


def union_conversions(click_out: DataFrame, saved: DataFrame) -> DataFrame:
    """Union both conversion logs, adding the log name as ``source``."""
    clicks = click_out.withColumn("source", F.lit("click_out"))
    return clicks.unionByName(saved.withColumn("source", F.lit("saved")))


def search_log_name() -> Column:
    """Return an expression for the name of the log that a unioned search row came from."""
    return F.when(F.col("is_image_area"), "search_area_history").otherwise(
        "search_history"
    )


def read_searches(
    spark: SparkSession, location: str, scan: Scan = scan_source
) -> DataFrame:
    """Read and union both raw search logs."""
    return union_searches(
        scan(spark, location, "search_history"),
        scan(spark, location, "search_area_history"),
    )


def read_conversions(
    spark: SparkSession, location: str, scan: Scan = scan_source
) -> DataFrame:
    """Read and union both raw conversion logs."""
    return union_conversions(
        scan(spark, location, "click_out"), scan(spark, location, "saved")
    )


def read_events(
    spark: SparkSession, location: str, scan: Scan = scan_source
) -> DataFrame:
    """Union all four raw logs, tagged by ``source``. Conversions have null text and image URL."""
    searches = read_searches(spark, location, scan).withColumn(
        "source", search_log_name()
    )
    return searches.unionByName(
        read_conversions(spark, location, scan), allowMissingColumns=True
    )


def read_exclusions(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw list of excluded user IDs."""
    return scan_source(spark, location, "excluded_user_ids")


def read_logs(spark: SparkSession, location: str, scan: Scan = scan_source) -> Logs:
    """Read the five source tables of a trend run."""
    return Logs(
        read_searches(spark, location, scan),
        read_conversions(spark, location, scan),
        read_exclusions(spark, location),
    )


def read_logs_for_runs(
    spark: SparkSession,
    location: str,
    settings: TrendSettings,
    first_run: datetime,
    last_run: datetime | None = None,
) -> Logs:
    """Read the five source tables, pruning date partitions outside the runs' lookback windows.

    A live run omits ``last_run``, because it also reads rows dated after its run time.
    """

    def scan_pruned(spark: SparkSession, location: str, name: str) -> DataFrame:
        is_search = name in SEARCH_LOGS
        hours = (
            settings.lookback_hours
            if is_search
            else settings.attribution_lookback_hours
        )
        date_filter = F.col(DAY_COLUMN) >= (as_utc(first_run) - hours * HOUR).date()
        if last_run:
            date_filter &= F.col(DAY_COLUMN) <= as_utc(last_run).date()
        return scan_source(spark, location, name, date_filter)

    return read_logs(spark, location, scan_pruned)
