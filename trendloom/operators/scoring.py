"""Aggregate phrase occurrences, one row per search identity and position, into scores.

All aggregates use map-side partial aggregation, and the distinct count shuffles on both phrase
and user, so a phrase that appears in most searches does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.scores import has_conversions, phrase_score
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.schemas import SCORED_COLUMNS


def count_increments() -> dict[str, Column]:
    """Return the per-occurrence increment for each of a phrase's additive counts."""
    clicks = F.col("num_click_out_events")
    saves = F.col("num_save_events")
    return {
        "num_search_query_events": F.lit(1),
        "num_click_out_events": clicks,
        "num_save_events": saves,
        "area_clicks": F.when(F.col("is_image_area"), clicks).otherwise(0),
        "area_saves": F.when(F.col("is_image_area"), saves).otherwise(0),
    }


def converting_user_id() -> Column:
    """Return an occurrence's ``user_id`` if its search identity converted, otherwise null."""
    return F.when(has_conversions(), F.col("user_id"))


def aggregate_score_components(
    occurrences: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the unweighted counts needed to score each phrase with any weights."""
    return occurrences.groupBy(*by, "ngram").agg(
        *(
            F.sum(increment).alias(name)
            for name, increment in count_increments().items()
        ),
        F.count_distinct(converting_user_id()).alias("num_converting_users"),
    )


def count_ngram_events(occurrences: DataFrame) -> DataFrame:
    """Return the total occurrences, clicks and saves per phrase."""
    return aggregate_score_components(occurrences).select(
        "ngram", "num_search_query_events", "num_click_out_events", "num_save_events"
    )


def count_converting_users(occurrences: DataFrame) -> DataFrame:
    """Return the exact number of distinct users with a click or a save per phrase."""
    return aggregate_score_components(occurrences).select(
        "ngram", "num_converting_users"
    )


def compute_engagement_scores(
    components: DataFrame,
    settings: TrendSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``engagement_score`` to the four published counts from ``aggregate_score_components``."""
    scored = components.withColumn("engagement_score", phrase_score(settings))
    return scored.select(*by, *SCORED_COLUMNS)


def engagement_score(
    occurrences: DataFrame,
    settings: TrendSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each phrase's four counts and its score, which is 0 if no user converted."""
    return compute_engagement_scores(
        aggregate_score_components(occurrences, by), settings, by
    )


def normalize_scores(top: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``normalized_score``: min-max scaled to four decimals, or 0 if all scores are equal.

    Intended for top-K results, where each window partition is small.
    """
    score = F.col("engagement_score")
    window = Window.partitionBy(*by)
    min_score = F.min(score).over(window)
    max_score = F.max(score).over(window)
    scaled = F.round(F.try_divide(score - min_score, max_score - min_score), 4)
    return top.withColumn("normalized_score", F.coalesce(scaled, F.lit(0.0)))
