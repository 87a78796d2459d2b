"""Pipeline stages that attribute conversions and rank phrases, with no time window applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.attribution import (
    attribute,
    collapse_searches,
    earliest_conversions,
)
from trendloom.operators.phrases import explode_ngrams
from trendloom.operators.scoring import (
    count_converting_users,
    count_ngram_events,
    normalize_scores,
)
from trendloom.operators.searches import exclude_users
from trendloom.operators.trends import get_top_bigrams, phrase_scores
from trendloom.plans.history.tables import (
    attributed_searches,
    clean_searches,
    search_identities,
)
from trendloom.settings import DEFAULT_SETTINGS
from trendloom.sources.logs import read_conversions, read_exclusions


def first_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest click-out per non-excluded user and item."""
    return _read_first_conversions(spark, source_dir, "click_out").drop("first_save_at")


def first_saves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest save per non-excluded user and item."""
    return _read_first_conversions(spark, source_dir, "saved").drop("first_click_at")


def searches_with_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cleaned search with its attributed click-out, if any."""
    clicks = _read_first_conversions(spark, source_dir, "click_out")
    return attribute(clean_searches(spark, source_dir), clicks).drop("saved_at")


def searches_with_saves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cleaned search with its attributed save, if any."""
    saves = _read_first_conversions(spark, source_dir, "saved")
    return attribute(clean_searches(spark, source_dir), saves).drop("clicked_at")


def deduplicated_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate attributed searches to one row per search identity, before weighting."""
    return collapse_searches(attributed_searches(spark, source_dir))


def identity_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the engagement weight of each search identity."""
    return search_identities(spark, source_dir).select("search_id", "engagement_weight")


def bigram_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count searches, clicks and saves per bigram."""
    return count_ngram_events(explode_ngrams(search_identities(spark, source_dir)))


def bigram_converting_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct converting users per bigram."""
    return count_converting_users(explode_ngrams(search_identities(spark, source_dir)))


def bigram_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the four count metrics and the engagement score per bigram."""
    return phrase_scores(search_identities(spark, source_dir))


def ranked_bigrams(
    spark: SparkSession, source_dir: str, k: int = DEFAULT_SETTINGS.top_k
) -> DataFrame:
    """Return the top ``k`` bigrams with their ranks."""
    return get_top_bigrams(search_identities(spark, source_dir), k)


def top_bigrams(
    spark: SparkSession, source_dir: str, k: int = DEFAULT_SETTINGS.top_k
) -> DataFrame:
    """Return the top ``k`` bigrams without the rank column."""
    return ranked_bigrams(spark, source_dir, k).drop("rank")


def normalized_bigrams(
    spark: SparkSession, source_dir: str, k: int = DEFAULT_SETTINGS.top_k
) -> DataFrame:
    """Return the top ``k`` bigrams with their scores normalized to [0, 1]."""
    return normalize_scores(top_bigrams(spark, source_dir, k))


def _read_first_conversions(
    spark: SparkSession, source_dir: str, source_name: str
) -> DataFrame:
    conversions = read_conversions(spark, source_dir).where(
        F.col("source") == source_name
    )
    return exclude_users(
        earliest_conversions(conversions), read_exclusions(spark, source_dir)
    )
