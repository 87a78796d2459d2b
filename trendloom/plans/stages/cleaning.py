"""Pipeline stages that clean raw search logs and extract phrases."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.text import drop_short_tokens, drop_stop_words, tokenize
from trendloom.operators.phrases import explode_ngrams
from trendloom.operators.searches import (
    drop_null_users,
    drop_blank_text,
    exclude_users,
    normalize_text,
    search_identity,
    filter_by_lookback,
)
from trendloom.period import PERIOD_END
from trendloom.settings import DEFAULT_SETTINGS
from trendloom.sources.logs import (
    align_searches,
    read_exclusions,
    read_searches,
    scan_source,
)


def source_rows(
    spark: SparkSession, source_dir: str, name: str = "search_history"
) -> DataFrame:
    """Read a source table with its declared schema."""
    return scan_source(spark, source_dir, name)


def aligned_area_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the image-area log aligned to the common search schema."""
    area_searches = scan_source(spark, source_dir, "search_area_history")
    return align_searches(area_searches, "original_image_url", is_image_area=True)


def merged_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the union of both raw search logs."""
    return read_searches(spark, source_dir)


def known_user_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw searches with a non-null user."""
    return drop_null_users(read_searches(spark, source_dir))


def non_excluded_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw searches after filtering out excluded users."""
    return exclude_users(
        read_searches(spark, source_dir), read_exclusions(spark, source_dir)
    )


def recent_searches(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = PERIOD_END,
    lookback_hours: int = DEFAULT_SETTINGS.lookback_hours,
) -> DataFrame:
    """Return the raw searches within a run's lookback window."""
    return filter_by_lookback(read_searches(spark, source_dir), lookback_hours, as_of)


def non_blank_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw searches with non-blank text."""
    return drop_blank_text(read_searches(spark, source_dir))


def normalized_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the non-blank searches with trimmed, lowercase text."""
    return normalize_text(non_blank_searches(spark, source_dir))


def identified_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the normalized searches with their ``search_id``."""
    return search_identity(normalized_searches(spark, source_dir))


def text_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all tokens of each distinct text."""
    return _tokens_per_text(spark, source_dir, tokenize("text"))


def long_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the tokens of each distinct text, with short tokens removed."""
    tokens = drop_short_tokens(tokenize("text"), DEFAULT_SETTINGS.minimum_token_length)
    return _tokens_per_text(spark, source_dir, tokens)


def non_stop_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the tokens of each distinct text, with stop words removed."""
    tokens = drop_stop_words(tokenize("text"), DEFAULT_SETTINGS.stop_words)
    return _tokens_per_text(spark, source_dir, tokens)


def text_bigrams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bigrams of each distinct text, without filtering by user."""
    return explode_ngrams(_distinct_texts(spark, source_dir)).drop("n")


def _distinct_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalized_searches(spark, source_dir).select("text").distinct()


def _tokens_per_text(spark: SparkSession, source_dir: str, tokens: Column) -> DataFrame:
    return _distinct_texts(spark, source_dir).withColumn(
        "tokens", F.array_join(tokens, " ")
    )
