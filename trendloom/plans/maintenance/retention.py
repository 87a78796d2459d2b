"""Log retention: roll expired landing partitions up into daily bigram totals, then drop them."""

from datetime import date, datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.attribution import collapse_searches
from trendloom.operators.trends import build_attributed_searches, phrase_scores
from trendloom.period import DAY, PERIOD_END, as_utc
from trendloom.plans.maintenance.landing import (
    events_to_logs,
    delete_superseded_files,
    get_or_create_landed_logs,
)
from trendloom.sources.logs import Logs, read_exclusions
from trendloom.sources.schemas import EVENT_LOGS
from trendloom.sources.scratch import new_scratch_path
from trendloom.sources.tables import StoredTable

RETENTION_DAYS = 7
ARCHIVE_SCHEMA = (
    "search_date date, ngram string, num_search_query_events bigint, num_click_out_events bigint, "
    "num_save_events bigint, num_converting_users bigint, engagement_score double"
)


def archive_expired_logs(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: datetime = PERIOD_END,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive and drop landing partitions older than ``keep_days``, and return the archive.

    Each day is archived once, before it is dropped, so a rerun only completes pending drops. A null
    in the exclusion list would produce an empty archive, so the run is a no-op in that case. For
    cleanup of the dropped partitions' files, see ``delete_superseded_files``.
    """
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    warehouse = warehouse or new_scratch_path(spark)
    events = get_or_create_landed_logs(spark, source_dir, warehouse).dated
    archive = StoredTable(
        spark, f"{warehouse}/phrase_archive", ARCHIVE_SCHEMA, ["search_date"]
    )
    excluded = read_exclusions(spark, source_dir)
    if not excluded.where(F.col("user_id").isNull()).isEmpty():
        return archive.read()

    cutoff_date = as_utc(as_of).date() - keep_days * DAY
    expired = {day for day in _get_partition_dates(events) if day < cutoff_date}
    if unarchived := expired - _get_partition_dates(archive):
        archive.append(
            compute_daily_totals(events_to_logs(events.read(), excluded), unarchived)
        )
    if expired:
        events.drop_partitions(product(EVENT_LOGS, expired))
    delete_superseded_files(events)
    return archive.read()


def compute_daily_totals(logs: Logs, days: set[date]) -> DataFrame:
    """Compute daily bigram metrics for ``days``, attributing conversions from any date."""
    searches = logs.searches.where(F.col("event_date").isin(*days))
    attributed = build_attributed_searches(logs._replace(searches=searches))
    by_day = collapse_searches(attributed, ["event_date"])
    return phrase_scores(by_day, by=["event_date"]).withColumnRenamed(
        "event_date", "search_date"
    )


def _get_partition_dates(table: StoredTable) -> set[date]:
    return {
        date.fromisoformat(partition[-1]) for partition in table.loads_per_partition()
    }
