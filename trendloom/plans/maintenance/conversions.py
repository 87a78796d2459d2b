"""Incremental updates to the first-conversions table, batched by arrival date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import utc_date
from trendloom.operators.attribution import (
    FIRST_CONVERSION_SCHEMA,
    USER_ITEM_KEY,
    earliest_conversions,
    changed_first_conversions,
)
from trendloom.operators.searches import exclude_users
from trendloom.period import DAY, midnight
from trendloom.sources.logs import read_conversions, read_exclusions
from trendloom.sources.scratch import new_scratch_path, temporary
from trendloom.sources.tables import KeyedTable

# version = day ordinal * VERSIONS_PER_DAY + number of times that day was already applied.
VERSIONS_PER_DAY = 10**6


def first_conversion_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the first-conversions table. Its version encodes the last arrival date applied."""
    schema = f"{FIRST_CONVERSION_SCHEMA}, inserted_on date, changed_on date"
    return KeyedTable(spark, f"{warehouse}/first_conversions", schema, USER_ITEM_KEY)


def upsert_first_conversions(table: KeyedTable, batch: DataFrame, day: date) -> None:
    """Idempotently upsert the earliest conversions from one daily batch."""
    changes = changed_first_conversions(
        table.lookup(batch.select(*USER_ITEM_KEY)), batch
    )
    audit_cols = {
        "inserted_on": F.coalesce("inserted_on", F.lit(day)),
        "changed_on": F.lit(day),
    }
    version = max(day.toordinal() * VERSIONS_PER_DAY, (table.last_version() or 0) + 1)
    table.upsert(changes.withColumns(audit_cols), version)


def merge_first_conversions(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Upsert each daily batch up to and including ``through``, and return the table.

    A restart reprocesses the last applied day, because more rows may have arrived on that day.
    """
    table = first_conversion_table(spark, warehouse or new_scratch_path(spark))
    conversions = read_conversions(spark, source_dir)
    if last_version := table.last_version():
        resume_at = midnight(date.fromordinal(last_version // VERSIONS_PER_DAY))
        conversions = conversions.where(F.col("arrived_at") >= resume_at)
    if through:
        conversions = conversions.where(F.col("arrived_at") < midnight(through + DAY))

    by_day = earliest_conversions(
        conversions.withColumn("day", utc_date("arrived_at")), ["day"]
    )
    eligible = exclude_users(by_day, read_exclusions(spark, source_dir)).hint(
        "rebalance", "day"
    )
    # Stage all pending days so the logs are scanned once and each batch reads only its partition.
    with temporary(eligible, partition_by=["day"]) as batches:
        for (day,) in sorted(batches.select("day").distinct().collect()):
            upsert_first_conversions(
                table, batches.where(F.col("day") == day).drop("day"), day
            )
    return table.read()
