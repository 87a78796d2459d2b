"""Cleaned, attributed and scored searches over the full history, with no time window."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.operators.attribution import (
    attribute,
    collapse_searches,
    earliest_conversions,
    with_engagement_weight,
)
from trendloom.operators.ordered import number_rows
from trendloom.operators.phrases import UP_TO_TRIGRAMS, explode_ngrams
from trendloom.operators.ranking import trend_sort_order
from trendloom.operators.scoring import engagement_score
from trendloom.operators.searches import clean, exclude_users
from trendloom.sources.logs import read_conversions, read_exclusions, read_searches
from trendloom.sources.schemas import SCORED_COLUMNS, SEARCH_COLUMNS


def clean_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union both search logs, dropping undated, blank and excluded-user rows but not duplicates."""
    searches = clean(
        read_searches(spark, source_dir), read_exclusions(spark, source_dir)
    )
    return searches.select(*SEARCH_COLUMNS)


def first_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first click-out and first save per user and item, omitting excluded users."""
    earliest = earliest_conversions(read_conversions(spark, source_dir))
    return exclude_users(earliest, read_exclusions(spark, source_dir))


def attributed_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every cleaned search with the timestamps of its attributed click-out and save."""
    earliest = earliest_conversions(read_conversions(spark, source_dir))
    return attribute(clean_searches(spark, source_dir), earliest)


def search_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return attributed row counts and engagement weight per user, image and query text."""
    return with_engagement_weight(
        collapse_searches(attributed_searches(spark, source_dir))
    )


def query_ngram_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index each distinct query text by its 1- to 3-grams, to trace a trend to its queries."""
    texts = clean_searches(spark, source_dir).select("text").distinct()
    return explode_ngrams(texts, UP_TO_TRIGRAMS)


def ngram_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute counts and scores for all 1- to 3-grams, ranked within each n-gram length."""
    occurrences = explode_ngrams(search_identities(spark, source_dir), UP_TO_TRIGRAMS)
    scored = engagement_score(occurrences, by=["n"])
    return number_rows(scored, ["n"], trend_sort_order()).select(
        "n", "rank", *SCORED_COLUMNS
    )
