"""Audience metrics per bigram: user concentration, conversion rate, retention and overlap."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import has_conversions
from trendloom.functions.times import utc_date
from trendloom.operators.attribution import collapse_searches
from trendloom.operators.phrases import explode_ngrams
from trendloom.operators.ranking import first_rows
from trendloom.operators.trends import get_top_bigrams
from trendloom.period import LAST_DAY
from trendloom.plans.history.tables import (
    attributed_searches,
    clean_searches,
    search_identities,
)
from trendloom.settings import DEFAULT_SETTINGS
from trendloom.sources.scratch import checkpoint


def trend_user_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much of each bigram's score comes from its top contributing user.

    ``concentration`` is the Herfindahl index (sum of squared user shares): 1 for a single user.
    """
    contribution = F.col("contribution")
    num_users = F.count("*")
    total_weight = F.sum(contribution)
    max_weight = F.max(contribution)
    return (
        explode_ngrams(search_identities(spark, source_dir).where(has_conversions()))
        .groupBy("ngram", "user_id")
        .agg(F.sum("engagement_weight").alias("contribution"))
        .groupBy("ngram")
        .agg(
            num_users.alias("num_converting_users"),
            F.min_by("user_id", F.struct(-contribution, "user_id")).alias(
                "top_user_id"
            ),
            (max_weight / total_weight).alias("top_user_share"),
            (F.sum(contribution**2) / total_weight**2).alias("concentration"),
            ((total_weight - max_weight) * (num_users - 1)).alias(
                "score_without_top_user"
            ),
        )
    )


def unmet_demand(
    spark: SparkSession,
    source_dir: str,
    min_users: int = 10,
    max_converting_percent: int = 10,
) -> DataFrame:
    """Find widely searched bigrams with low conversion rates, which the engagement score misses."""
    num_users = F.col("num_users")
    num_converters = F.col("num_converting_users")
    return (
        explode_ngrams(search_identities(spark, source_dir))
        .groupBy("ngram", "user_id")
        .agg(F.bool_or(has_conversions()).alias("converted"))
        .groupBy("ngram")
        .agg(
            F.count("*").alias("num_users"),
            F.count_if("converted").alias("num_converting_users"),
        )
        .where(
            (num_users >= min_users)
            & (num_converters * 100 <= num_users * max_converting_percent)
        )
        .withColumns(
            {
                "missed_users": num_users - num_converters,
                "conversion_rate": num_converters / num_users,
            }
        )
    )


def trend_retention(
    spark: SparkSession,
    source_dir: str,
    last_day: date = LAST_DAY,
    return_days: int = 7,
    min_users: int = 10,
) -> DataFrame:
    """Count the users who search a bigram again 1 to ``return_days`` days after their first search.

    This distinguishes sustained demand from short-lived spikes. Users are included only if their
    full return window ends on or before ``last_day``, to avoid a bias against recent bigrams.
    """
    # Dates are deduplicated per bigram and user, so the second one is always a later day.
    first_day, second_day = (F.get(F.sort_array("days"), index) for index in (0, 1))
    is_returning = F.datediff(second_day, first_day) <= return_days
    return (
        explode_ngrams(clean_searches(spark, source_dir))
        .groupBy("ngram", "user_id")
        .agg(F.collect_set(utc_date("created_at")).alias("days"))
        .where(F.date_add(first_day, return_days) <= last_day)
        .groupBy("ngram")
        .agg(
            F.count("*").alias("num_users"),
            F.count_if(is_returning).alias("num_returning_users"),
        )
        .where(F.col("num_users") >= min_users)
        .withColumn("return_rate", F.col("num_returning_users") / F.col("num_users"))
    )


def count_shared_users(memberships: DataFrame, num_trends: int) -> DataFrame:
    """Count ``shared_users`` for each pair of trends, given rows of ``user_id`` and trend ``rank``.

    Each task computes ``X.T @ X`` for its partition of the binary user-by-trend matrix, so it emits
    at most ``num_trends`` squared rows instead of every user's trend pairs. The diagonal holds each
    trend's audience size.
    """
    num_cols = num_trends + 1

    def count_partition_overlaps(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        overlap_matrix = np.zeros((num_cols, num_cols))
        for batch in batches:
            user_ranks = batch["ranks"].reset_index(drop=True).explode().astype(int)
            membership_matrix = np.zeros((len(batch), num_cols))
            membership_matrix[user_ranks.index, user_ranks] = 1
            overlap_matrix += membership_matrix.T @ membership_matrix
        rank, other_rank = overlap_matrix.nonzero()
        counts = overlap_matrix[rank, other_rank].astype(np.int64)
        yield pd.DataFrame(
            {"rank": rank, "other_rank": other_rank, "shared_users": counts}
        )

    return (
        memberships.groupBy("user_id")
        .agg(F.collect_set("rank").alias("ranks"))
        .select("ranks")
        .mapInPandas(
            count_partition_overlaps, "rank int, other_rank int, shared_users bigint"
        )
        .groupBy("rank", "other_rank")
        .agg(F.sum("shared_users").alias("shared_users"))
    )


def related_trends(
    spark: SparkSession,
    source_dir: str,
    num_trends: int = DEFAULT_SETTINGS.top_k,
    num_related: int = 5,
) -> DataFrame:
    """Find related top bigrams by audience Jaccard similarity, skipping pairs that share a word."""
    attributed = checkpoint(attributed_searches(spark, source_dir))
    trends = get_top_bigrams(collapse_searches(attributed), num_trends)
    trends = checkpoint(trends.select("rank", "ngram"))
    memberships = explode_ngrams(attributed).join(F.broadcast(trends), "ngram")
    overlaps = checkpoint(count_shared_users(memberships, num_trends))

    audiences = (
        overlaps.where(F.col("rank") == F.col("other_rank"))
        .join(trends, "rank")
        .select("rank", "ngram", F.col("shared_users").alias("users"))
    )
    related_audiences = audiences.toDF("other_rank", "related_ngram", "related_users")
    num_shared = F.col("shared_users")
    similarity_order = [F.desc("jaccard"), "related_ngram"]
    return (
        overlaps.join(audiences, "rank")
        .join(related_audiences, "other_rank")
        .where(~F.arrays_overlap(F.split("ngram", " "), F.split("related_ngram", " ")))
        .withColumn(
            "jaccard",
            num_shared / (F.col("users") + F.col("related_users") - num_shared),
        )
        .transform(first_rows, num_related, ["ngram"], similarity_order, "related_rank")
        .select("ngram", "related_rank", "related_ngram", num_shared, "jaccard")
    )
