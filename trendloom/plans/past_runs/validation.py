"""Validate the settings and output tables of recorded runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.wording import lookback_label
from trendloom.operators.joins import skew_join
from trendloom.operators.ordered import previous_value
from trendloom.operators.quality import failed_tests, quality_gate
from trendloom.settings import DEFAULT_SETTINGS, RUN_SETTINGS, TABLE_NAME_FORMAT
from trendloom.sources.logs import scan_source

# The status code of a run that finished without an error.
STATUS_SUCCEEDED = 10
# Run ids are not reliably in time order, so they only break ties.
RUN_ORDER = ("started_at", "run_id")


def resolve_settings(runs_df: DataFrame) -> DataFrame:
    """Fill in default settings, and add ``bad_setting``, ``table_name`` and ``lookback_label``.

    ``bad_setting`` names the first setting below 1. If set, the table name and label are null.
    """
    resolved_settings = {
        name: F.coalesce(name, F.lit(getattr(DEFAULT_SETTINGS, name)))
        for name in RUN_SETTINGS
    }
    first_invalid_setting = F.coalesce(
        *(F.when(F.col(name) < 1, name) for name in RUN_SETTINGS)
    )
    is_valid = F.col("bad_setting").isNull()
    table_name = F.format_string(
        TABLE_NAME_FORMAT, "ngrams_n", "lookback_hours", "top_k"
    )
    return (
        runs_df.withColumns(resolved_settings)
        .withColumn("bad_setting", first_invalid_setting)
        .withColumn("table_name", F.when(is_valid, table_name))
        .withColumn(
            "lookback_label", F.when(is_valid, lookback_label(F.col("lookback_hours")))
        )
    )


def filter_valid_runs(runs_df: DataFrame, trends_df: DataFrame) -> DataFrame:
    """Return successful runs with valid settings whose stored rows, if any, pass quality checks."""
    failed_quality_df = quality_gate(trends_df, ["run_id"]).where(~F.col("passed"))
    return (
        resolve_settings(runs_df)
        .where((F.col("status") == STATUS_SUCCEEDED) & F.col("bad_setting").isNull())
        .join(failed_quality_df, "run_id", "left_anti")
    )


def run_settings_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each run's effective settings, first invalid setting, table name and label."""
    runs_df = resolve_settings(scan_source(spark, source_dir, "trend_runs"))
    return runs_df.select(
        "run_id", *RUN_SETTINGS, "bad_setting", "table_name", "lookback_label"
    )


def trend_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the results of the five data quality checks for each run's stored table."""
    return quality_gate(scan_source(spark, source_dir, "stored_trends"), ["run_id"])


def trend_test_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the n-grams that failed each quality check, for repairing the affected tables."""
    return failed_tests(scan_source(spark, source_dir, "stored_trends"), ["run_id"])


def stored_run_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the n-grams added, kept and dropped between consecutive valid runs of each table.

    A table can pass every check and still be wrong, e.g. after a log stalls. A ``turnover`` near 1
    indicates such a run. Turnover is the Jaccard distance between the two runs' n-gram sets.
    """
    trends_df = scan_source(spark, source_dir, "stored_trends")
    runs_df = filter_valid_runs(scan_source(spark, source_dir, "trend_runs"), trends_df)
    run_pairs_df = (
        previous_value(
            runs_df, F.col("run_id"), ["table_name"], RUN_ORDER, "previous_run_id"
        )
        .where(F.col("previous_run_id").isNotNull())
        .select("table_name", "run_id", "previous_run_id")
    )
    exploded_pairs_df = run_pairs_df.withColumn(
        "stored_by", F.explode(F.array("run_id", "previous_run_id"))
    )
    is_current_run = F.col("stored_by") == F.col("run_id")
    in_new, in_old = F.col("in_new"), F.col("in_old")
    changes_df = (
        skew_join(
            trends_df.withColumnRenamed("run_id", "stored_by"),
            exploded_pairs_df,
            ["stored_by"],
        )
        .groupBy("run_id", "ngram")
        .agg(
            F.bool_or(is_current_run).alias("in_new"),
            F.bool_or(~is_current_run).alias("in_old"),
        )
        .groupBy("run_id")
        .agg(
            F.count_if(~in_old).alias("num_added"),
            F.count_if(in_new & in_old).alias("num_kept"),
            F.count_if(~in_new).alias("num_dropped"),
            F.avg((in_new != in_old).cast("int")).alias("turnover"),
        )
    )
    return run_pairs_df.join(changes_df, "run_id", "left").fillna(0)
