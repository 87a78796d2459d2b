"""Data profiling of the raw sources, and counts of the rows dropped by each cleaning rule."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.text import clean_tokens, normalize, trim
from trendloom.operators.searches import has_null_exclusion, flag_listed
from trendloom.period import HOUR, PERIOD_END, as_utc
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import (
    read_exclusions,
    read_searches,
    scan_source,
    search_log_name,
)
from trendloom.sources.schemas import EVENT_LOGS


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every source column for nulls, blanks, cardinality, skew and maximum length."""
    source_names = (*EVENT_LOGS, "excluded_user_ids")
    unpivoted = (
        _unpivot_table(scan_source(spark, source_dir, name), name)
        for name in source_names
    )
    row_count = F.col("rows")
    has_value = F.col("string").isNotNull() | F.col("instant").isNotNull()

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, row_count).otherwise(0)

    return (
        reduce(DataFrame.unionByName, unpivoted)
        .groupBy("source", "column_name", "string", "instant")
        .agg(F.sum(row_count).alias("rows"))
        .groupBy("source", "column_name")
        .agg(
            F.sum(row_count).alias("num_rows"),
            F.sum(row_count_if(~has_value)).alias("num_nulls"),
            F.sum(row_count_if(trim("string") == "")).alias("num_blank"),
            F.count_if(has_value).alias("num_distinct"),
            F.max(row_count_if(has_value)).alias("top_value_rows"),
            F.max(F.length("string")).alias("max_length"),
        )
    )


def _unpivot_table(table: DataFrame, source: str) -> DataFrame:
    """Unpivot a table of string and timestamp columns into one row per cell.

    An all-null placeholder row with a count of 0 keeps an empty table's columns in the report.
    """
    placeholder = table.sparkSession.range(1).select(F.lit(0).alias("rows"))
    with_counts = table.withColumn("rows", F.lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if dtype == "string" else F.lit(None).cast("string")).alias(
                "string"
            ),
            (F.lit(None).cast("timestamp") if dtype == "string" else F.col(name)).alias(
                "instant"
            ),
        )
        for name, dtype in table.dtypes
    ]
    return with_counts.select(
        F.lit(source).alias("source"), "rows", F.inline(F.array(cells))
    )


def search_drop_reasons(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = PERIOD_END,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count a run's raw search rows by the first cleaning rule that drops them, if any."""
    excluded = read_exclusions(spark, source_dir)
    created_at = F.col("created_at")
    num_tokens = F.size(clean_tokens(normalize("text"), settings))
    outcome = (
        F.when(F.col("user_id").isNull(), "anonymous")
        .when(F.col("is_listed") | has_null_exclusion(excluded), "excluded")
        .when(created_at.isNull(), "no_time")
        .when(created_at < as_utc(as_of) - settings.lookback_hours * HOUR, "too_old")
        .when(F.col("text").isNull() | (trim("text") == ""), "blank_text")
        .when(num_tokens < settings.ngrams_n, "too_few_tokens")
        .otherwise("kept")
    )
    source_total = F.sum("num_rows").over(Window.partitionBy("source"))
    return (
        flag_listed(read_searches(spark, source_dir), excluded)
        .withColumns({"source": search_log_name(), "outcome": outcome})
        .groupBy("source", "outcome")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("user_id").alias("num_users"),
        )
        .withColumn("share", F.col("num_rows") / source_total)
    )
