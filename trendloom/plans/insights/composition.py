"""Score breakdowns by search origin, weights, users, items and individual searches."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import (
    conversion_weight,
    has_conversions,
    is_converted,
    phrase_score,
)
from trendloom.operators.attribution import collapse_searches
from trendloom.operators.phrases import explode_distinct_bigrams, explode_ngrams
from trendloom.operators.ranking import first_rows, get_ngram_ranks, top_k
from trendloom.operators.scoring import aggregate_score_components
from trendloom.operators.trends import get_top_bigrams, phrase_scores
from trendloom.plans.history.tables import attributed_searches, search_identities
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.scratch import checkpoint


def trends_by_origin(
    spark: SparkSession, source_dir: str, num_trends: int = DEFAULT_SETTINGS.top_k
) -> DataFrame:
    """Return the top bigrams of plain and image-area searches, with their rank and score in both.

    Each search log is scored independently against all conversions.
    """
    origin = F.when(F.col("is_image_area"), "area").otherwise("plain")
    scored = checkpoint(
        attributed_searches(spark, source_dir)
        .withColumn("origin", origin)
        .transform(collapse_searches, by=["origin"])
        .transform(phrase_scores, by=["origin"])
        .select("origin", "ngram", "engagement_score")
    )
    return (
        get_ngram_ranks(scored, top_k(scored, num_trends, ["origin"]), ["origin"])
        .groupBy("ngram")
        .pivot("origin", ["plain", "area"])
        .agg(F.max("rank").alias("rank"), F.max("engagement_score").alias("score"))
    )


def weight_sensitivity(
    spark: SparkSession,
    source_dir: str,
    save_weights: Sequence[int] = (1, 3, 5),
    image_weights: Sequence[int] = (1, 2, 3),
    num_trends: int = DEFAULT_SETTINGS.top_k,
) -> DataFrame:
    """Return the top bigrams for each weight combination, with their rank under default weights.

    Score components are aggregated once and then reweighted for each combination.
    """

    def build_variant(save_weight: int, image_weight: int) -> Column:
        settings = TrendSettings(
            saved_item_multiplier=save_weight, image_area_multiplier=image_weight
        )
        return F.struct(
            F.lit(save_weight).alias("save_weight"),
            F.lit(image_weight).alias("image_weight"),
            phrase_score(settings).alias("engagement_score"),
        )

    variants = [
        build_variant(*weights) for weights in product(save_weights, image_weights)
    ]
    weight_cols = ["save_weight", "image_weight"]
    components = checkpoint(
        aggregate_score_components(explode_ngrams(search_identities(spark, source_dir)))
    )
    reweighted = components.select("ngram", F.inline(F.array(variants)))
    top_bigrams = checkpoint(top_k(reweighted, num_trends, weight_cols))
    return (
        get_ngram_ranks(
            components.withColumn("engagement_score", phrase_score()), top_bigrams
        )
        .select("ngram", F.col("rank").alias("default_rank"))
        .join(top_bigrams, "ngram")
        .select(*weight_cols, "rank", "ngram", "engagement_score", "default_rank")
    )


def trend_rank_stability(
    spark: SparkSession,
    source_dir: str,
    num_shown: int = DEFAULT_SETTINGS.top_k_display,
) -> DataFrame:
    """Estimate each bigram's rank stability across 64 random 50% subsamples of users.

    Returns one row per bigram in the top ``num_shown`` of any subsample. ``shown_share`` is the
    fraction of such subsamples: near 1 for a robust trend, low for one driven by a few users.
    """
    # Each of the 64 hex digits of a user's hash decides membership in one subsample (p = 0.5).
    hash_digits = F.split(F.sha2("user_id", 256), "")
    return (
        explode_ngrams(search_identities(spark, source_dir).where(has_conversions()))
        .groupBy("ngram", "user_id")
        .agg(F.sum("engagement_weight").alias("weight"))
        .select("ngram", "weight", F.posexplode(hash_digits).alias("half", "digit"))
        .where(F.col("digit") < "8")
        .groupBy("half", "ngram")
        .agg((F.sum("weight") * F.count("*")).alias("engagement_score"))
        .transform(top_k, num_shown, ["half"])
        .groupBy("ngram")
        .agg((F.count("*") / 64).alias("shown_share"), F.min("rank").alias("best_rank"))
    )


def trend_top_items(
    spark: SparkSession,
    source_dir: str,
    num_trends: int = DEFAULT_SETTINGS.top_k,
    num_items: int = 5,
) -> DataFrame:
    """Return the top items for each top bigram, ranked by weighted clicks and saves."""
    attributed = checkpoint(attributed_searches(spark, source_dir))
    trends = get_top_bigrams(collapse_searches(attributed), num_trends)
    engagement = conversion_weight(F.col("num_clicks"), F.col("num_saves"))
    return (
        explode_distinct_bigrams(attributed.where(is_converted()))
        .join(F.broadcast(trends), "ngram", "left_semi")
        .groupBy("ngram", "item_id")
        .agg(
            F.count("clicked_at").alias("num_clicks"),
            F.count("saved_at").alias("num_saves"),
            F.count_distinct("user_id").alias("num_users"),
        )
        .transform(
            first_rows,
            num_items,
            ["ngram"],
            [engagement.desc(), "item_id"],
            "item_rank",
        )
        .select("ngram", "item_rank", "item_id", "num_clicks", "num_saves", "num_users")
    )


def trend_review_sample(
    spark: SparkSession,
    source_dir: str,
    num_trends: int = DEFAULT_SETTINGS.top_k,
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return a uniform sample of each top bigram's search identities for manual review.

    Sampling by smallest seeded hash keeps the result independent of row order and retries.
    """
    identities = checkpoint(search_identities(spark, source_dir))
    candidates = checkpoint(
        explode_distinct_bigrams(identities)
        .join(
            F.broadcast(get_top_bigrams(identities, num_trends)), "ngram", "left_semi"
        )
        .select("ngram", "search_id", "text", "is_image_area")
    )
    sample_hash = F.xxhash64(F.lit(seed), "ngram", "search_id")
    sampled = first_rows(
        candidates, sample_size, ["ngram"], [sample_hash, "search_id"]
    ).drop("rank")
    return sampled.join(
        candidates.groupBy("ngram").agg(F.count("*").alias("population")), "ngram"
    )
