"""Rendering of top-ranked trends as chat messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.wording import digest_entry, digest_header
from trendloom.settings import TrendSettings


def format_trends(ranked: DataFrame) -> DataFrame:
    """Add ``entry``, the formatted digest text for each ranked row."""
    return ranked.withColumn("entry", digest_entry())


def build_digest_header(settings: TrendSettings) -> Column:
    """Build the digest header from the run settings."""
    top_k = F.lit(settings.top_k_display)
    hours = F.lit(settings.lookback_hours)
    return digest_header(top_k, hours, settings.title)


def trend_digest(top_trends: DataFrame, settings: TrendSettings) -> DataFrame:
    """Render one table's ranked rows as exactly one row of ``num_entries`` and ``message``."""
    message = F.concat(build_digest_header(settings), "body")
    return _build_digest_bodies(top_trends, by=()).select(
        "num_entries", message.alias("message")
    )


def trend_digests(
    top_trends: DataFrame, headers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Build one message per row of ``headers``. Groups with no trends get only their ``header``."""
    return headers.join(_build_digest_bodies(top_trends, by), list(by), "left").select(
        *by,
        F.coalesce("num_entries", F.lit(0)).alias("num_entries"),
        F.concat_ws("", "header", "body").alias("message"),
    )


def _build_digest_bodies(top_trends: DataFrame, by: Sequence[str]) -> DataFrame:
    # collect_list is bounded: each group has at most top_k_display rows.
    sorted_entries = F.sort_array(F.collect_list(F.struct("rank", "entry")))
    body = F.array_join(sorted_entries["entry"], "")
    grouped_entries = format_trends(top_trends).groupBy(*by)
    return grouped_entries.agg(F.count("*").alias("num_entries"), body.alias("body"))
