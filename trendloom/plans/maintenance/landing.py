"""Landing tables for the four logs, partitioned by source and event date, and user purges."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import utc_date
from trendloom.operators.joins import skew_join
from trendloom.operators.searches import drop_undated, filter_by_date_range
from trendloom.operators.trends import trending_ngrams
from trendloom.period import HOUR, PERIOD_END, as_utc
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import Logs, read_events, read_exclusions
from trendloom.sources.schemas import CONVERSION_LOGS, EVENT_LOGS, SEARCH_LOGS
from trendloom.sources.scratch import checkpoint, new_scratch_path
from trendloom.sources.tables import StoredTable

EVENT_SCHEMA = (
    "source string, event_date date, created_at timestamp, user_id string, item_id string, "
    "text string, image_url string, arrived_at timestamp"
)
PARTITION_COLUMNS = ["source", "event_date"]

logger = logging.getLogger(__name__)


def event_table(
    spark: SparkSession, warehouse: str, name: str = "events"
) -> StoredTable:
    """Return a table of raw events partitioned by source log and UTC date."""
    return StoredTable(spark, f"{warehouse}/{name}", EVENT_SCHEMA, PARTITION_COLUMNS)


def quarantine_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of rows with no event time, and therefore a null ``event_date``."""
    return event_table(spark, warehouse, "quarantine")


class LandedLogs(NamedTuple):
    """The landing tables for dated events and quarantined undated events."""

    dated: StoredTable
    undated: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, warehouse: str | None) -> "LandedLogs":
        """Return the landing tables in ``warehouse``, defaulting to a new scratch directory."""
        warehouse = warehouse or new_scratch_path(spark)
        return cls(event_table(spark, warehouse), quarantine_table(spark, warehouse))


def get_or_create_landed_logs(
    spark: SparkSession, source_dir: str, warehouse: str | None
) -> LandedLogs:
    """Return the warehouse's landing tables, running the initial load if needed."""
    landed = LandedLogs.at(spark, warehouse)
    if landed.dated.last_version() is None:
        land_events(read_events(spark, source_dir), landed)
    return landed


def delete_superseded_files(table: StoredTable) -> None:
    """Delete superseded files written by this run, and warn about any from earlier runs.

    The library only deletes files it created in this run, so the rest are left to a retention job.
    """
    table.erase_own_superseded()
    if remaining := table.superseded_folders():
        logger.warning(
            "removed rows stay on disk until these folders are expired: %s", remaining
        )


def land_events(
    events: DataFrame, landed: LandedLogs, days: Sequence[date] = ()
) -> None:
    """Overwrite the landed events, or only the given ``days``, and quarantine undated rows."""
    rows = events.withColumns(
        {"image_url": F.col("search_image_url"), "event_date": utc_date("created_at")}
    )
    landed.undated.replace(rows.where(F.col("created_at").isNull()))
    if days:
        in_range = filter_by_date_range(rows, min(days), max(days))
        partition_rows = in_range.where(F.col("event_date").isin(*days))
        landed.dated.replace_partitions(partition_rows, product(EVENT_LOGS, days))
    else:
        landed.dated.replace(drop_undated(rows))


def land_event_logs(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Load the four raw logs into the landing tables, and return per-partition statistics.

    After the initial full load, pass the ``days`` that can still receive rows to reload only those.
    """
    landed = LandedLogs.at(spark, warehouse)
    land_events(read_events(spark, source_dir), landed, days)
    return (
        landed.dated.read()
        .unionByName(landed.undated.read())
        .groupBy(PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("user_id").alias("num_users"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def purge_users(table: StoredTable, users: DataFrame) -> DataFrame:
    """Delete the given users' rows, and return ``rows_removed`` per partition.

    Only affected partitions are rewritten. For cleanup of their old files, see
    ``delete_superseded_files``.
    """
    users = users.select("user_id").distinct()
    removed_counts = checkpoint(
        table.read()
        .groupBy(*PARTITION_COLUMNS, "user_id")
        .count()
        .join(users, "user_id", "left_semi")
        .groupBy(PARTITION_COLUMNS)
        .agg(F.sum("count").alias("rows_removed"))
    )
    if affected_partitions := removed_counts.select(PARTITION_COLUMNS).collect():
        retained = skew_join(
            table.read_partitions(affected_partitions), users, ["user_id"], "left_anti"
        )
        table.replace_partitions(retained, affected_partitions)
    delete_superseded_files(table)
    return removed_counts


def purge_excluded_users(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Purge excluded users from the landing tables, and count removed and kept rows per partition.

    Because this deletes data, a null in the exclusion list matches no users here.
    """
    landed = get_or_create_landed_logs(spark, source_dir, warehouse)
    excluded = read_exclusions(spark, source_dir)

    def purge_and_count(table: StoredTable) -> DataFrame:
        removed_counts = purge_users(table, excluded)
        retained_counts = (
            table.read().groupBy(PARTITION_COLUMNS).agg(F.count("*").alias("rows_kept"))
        )
        return removed_counts.unionByName(retained_counts, allowMissingColumns=True)

    return (
        purge_and_count(landed.dated)
        .unionByName(purge_and_count(landed.undated))
        .groupBy(PARTITION_COLUMNS)
        .agg(
            F.sum("rows_removed").alias("rows_removed"),
            F.sum("rows_kept").alias("rows_kept"),
        )
        .fillna(0)
    )


def landed_trends(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: datetime = PERIOD_END,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute trends from the landed logs, pruning partitions older than the lookback windows."""
    events = get_or_create_landed_logs(spark, source_dir, warehouse).dated.read()

    def filter_to_lookback(df: DataFrame, hours: int) -> DataFrame:
        return df.where(F.col("event_date") >= (as_utc(as_of) - hours * HOUR).date())

    searches, conversions, excluded = events_to_logs(
        events, read_exclusions(spark, source_dir)
    )
    logs = Logs(
        filter_to_lookback(searches, settings.lookback_hours),
        filter_to_lookback(conversions, settings.attribution_lookback_hours),
        excluded,
    )
    return trending_ngrams(logs, as_of, settings)


def events_to_logs(events: DataFrame, excluded: DataFrame) -> Logs:
    """Convert landed events into the ``Logs`` input for a trend run."""
    searches = (
        events.where(F.col("source").isin(*SEARCH_LOGS))
        .withColumnRenamed("image_url", "search_image_url")
        .withColumn("is_image_area", F.col("source") == "search_area_history")
    )
    return Logs(
        searches, events.where(F.col("source").isin(*CONVERSION_LOGS)), excluded
    )
