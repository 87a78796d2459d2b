"""Audits of score distortion caused by duplicate rows and ``search_id`` collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import image_factor, row_weight
from trendloom.operators.phrases import explode_ngrams
from trendloom.operators.trends import build_attributed_searches
from trendloom.plans.history.tables import clean_searches
from trendloom.sources.logs import read_logs


def repeated_row_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bigrams whose score is inflated by duplicate deliveries of search rows.

    Rows are deduplicated with a count of their copies, so both scores are computed in one pass.
    """
    logs = read_logs(spark, source_dir)
    dedup_columns = logs.searches.drop("arrived_at").columns
    deduplicated = logs.searches.groupBy(dedup_columns).agg(
        F.count("*").alias("copies")
    )
    converted_identities = (
        build_attributed_searches(logs._replace(searches=deduplicated))
        .groupBy("search_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("text").alias("text"),
            F.bool_or("is_image_area").alias("is_image_area"),
            F.sum(row_weight() * F.col("copies")).alias("as_delivered"),
            F.sum(row_weight()).alias("once"),
        )
        .where(F.col("once") > 0)
    )
    num_users = F.count_distinct("user_id")
    return (
        explode_ngrams(converted_identities)
        .groupBy("ngram")
        .agg(
            (F.sum(F.col("as_delivered") * image_factor()) * num_users).alias(
                "engagement_score"
            ),
            (F.sum(F.col("once") * image_factor()) * num_users).alias(
                "score_without_repeats"
            ),
        )
        .where(F.col("engagement_score") != F.col("score_without_repeats"))
        .withColumn(
            "inflation", F.col("engagement_score") / F.col("score_without_repeats")
        )
    )


def identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return search IDs that appear in both search logs or collide because of unescaped pipes."""
    # Within one search_id, the lengths of user_id and text determine all three key components.
    num_variants = F.count_distinct(F.length("user_id"), F.length("text"))
    in_both_logs = (F.col("plain_rows") > 0) & (F.col("area_rows") > 0)
    return (
        clean_searches(spark, source_dir)
        .groupBy("search_id")
        .agg(
            F.count_if(~F.col("is_image_area")).alias("plain_rows"),
            F.count_if("is_image_area").alias("area_rows"),
            num_variants.alias("num_variants"),
        )
        .where(in_both_logs | (F.col("num_variants") > 1))
    )
