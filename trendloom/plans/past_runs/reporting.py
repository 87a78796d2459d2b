"""Dashboard rows, digests and current tables built from valid runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.wording import digest_header
from trendloom.operators.digest import trend_digests
from trendloom.operators.joins import skew_join
from trendloom.operators.quality import check_not_null
from trendloom.operators.ranking import trend_sort_order, first_rows
from trendloom.plans.past_runs.validation import RUN_ORDER, filter_valid_runs
from trendloom.settings import DEFAULT_SETTINGS
from trendloom.sources.logs import scan_source
from trendloom.sources.outbox import Outbox
from trendloom.sources.schemas import COUNT_COLUMNS, TREND_COLUMNS, TREND_SCHEMA
from trendloom.sources.scratch import checkpoint, new_scratch_path
from trendloom.sources.tables import StoredTable


def select_display_rows(trends_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the top ``top_k_display`` stored rows per given run, ranked but not renormalized."""
    with_limit_df = skew_join(
        trends_df, runs_df.select("run_id", "top_k_display"), ["run_id"]
    )
    display_df = first_rows(
        with_limit_df, F.col("top_k_display"), ["run_id"], trend_sort_order()
    )
    return display_df.select("run_id", "rank", *TREND_COLUMNS)


def top_display_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dashboard rows for every valid run."""
    trends_df = scan_source(spark, source_dir, "stored_trends")
    return select_display_rows(
        trends_df,
        filter_valid_runs(scan_source(spark, source_dir, "trend_runs"), trends_df),
    )


def stored_trend_digests(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    title: str = DEFAULT_SETTINGS.title,
) -> DataFrame:
    """Post a digest for every valid run and return the outbox contents.

    Runs with a null count in any displayed row are skipped; the others are still posted.
    """
    trends_df = scan_source(spark, source_dir, "stored_trends")
    runs_df = checkpoint(
        filter_valid_runs(scan_source(spark, source_dir, "trend_runs"), trends_df)
    )
    display_df = checkpoint(select_display_rows(trends_df, runs_df))
    header = digest_header(F.col("top_k_display"), F.col("lookback_hours"), title)
    eligible_runs_df = runs_df.join(
        check_not_null(display_df, *COUNT_COLUMNS), "run_id", "left_anti"
    )

    outbox = Outbox(
        spark, warehouse or new_scratch_path(spark), "past_runs", "run_id bigint"
    )
    outbox.post(
        trend_digests(
            display_df, eligible_runs_df.withColumn("header", header), ["run_id"]
        )
    )
    return outbox.read()


def current_tables(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the published trend tables. Filtering on ``table_name`` prunes partitions."""
    schema = f"table_name string, run_id bigint, {TREND_SCHEMA}"
    return StoredTable(
        spark, f"{warehouse}/current_trends", schema, partition_by=["table_name"]
    )


def publish_current_tables(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the latest valid run for each table name and return the published rows."""
    trends_df = scan_source(spark, source_dir, "stored_trends")
    latest_runs_df = (
        filter_valid_runs(scan_source(spark, source_dir, "trend_runs"), trends_df)
        .groupBy("table_name")
        .agg(F.max_by("run_id", F.struct(*RUN_ORDER)).alias("run_id"))
    )
    target_table = current_tables(spark, warehouse or new_scratch_path(spark))
    target_table.replace(skew_join(trends_df, latest_runs_df, ["run_id"]))
    return target_table.read()
