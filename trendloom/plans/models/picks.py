"""Personalized n-gram recommendations based on searches by users with similar interests."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.text import token_buckets
from trendloom.operators.joins import skew_join
from trendloom.operators.ordered import number_rows
from trendloom.operators.phrases import explode_ngrams
from trendloom.operators.ranking import first_rows
from trendloom.period import RECENT_START, as_utc
from trendloom.plans.history.tables import clean_searches
from trendloom.sources.scratch import checkpoint

NUM_INTEREST_FEATURES = 2**14
# Prior strength, in users, for smoothing segment popularity toward the global average.
PRIOR_USERS = 100

logger = logging.getLogger(__name__)


def personal_trend_picks(
    spark: SparkSession,
    source_dir: str,
    train_until: datetime = RECENT_START,
    num_picks: int = 10,
    min_users: int = 5,
    num_segments: int = 24,
    seed: int = 0,
    max_iterations: int = 20,
) -> DataFrame:
    """Recommend the most popular bigrams in each user's segment that the user has not searched.

    Candidates must have at least ``min_users`` users. They are ranked once per segment to avoid
    a cross join of users and candidates.
    """
    searches_df = clean_searches(spark, source_dir).where(
        F.col("created_at") < as_utc(train_until)
    )
    user_ngrams_df = checkpoint(
        explode_ngrams(searches_df).select("user_id", "ngram").distinct()
    )
    candidates_df = checkpoint(
        user_ngrams_df.groupBy("ngram")
        .agg(F.count("*").alias("all_users"))
        .where(F.col("all_users") >= min_users)
    )
    user_ngrams_df = skew_join(user_ngrams_df, candidates_df, ["ngram"], "left_semi")

    users_df = checkpoint(
        cluster_users_by_interest(user_ngrams_df, num_segments, seed, max_iterations)
    )
    user_ngrams_df = checkpoint(skew_join(user_ngrams_df, users_df, ["user_id"]))
    popularity = F.col("segment_users") + F.col("all_users") * (
        PRIOR_USERS / max(users_df.count(), 1)
    )
    segment_counts_df = user_ngrams_df.groupBy("segment", "ngram").agg(
        F.count("*").alias("segment_users")
    )
    rankings_df = checkpoint(
        candidates_df.withColumn("segment", F.explode(F.lit(list(range(num_segments)))))
        .join(segment_counts_df, ["segment", "ngram"], "left")
        .fillna({"segment_users": 0})
        .transform(number_rows, ["segment"], [popularity.desc(), "ngram"], "place")
        .select("segment", "place", "ngram")
    )

    searched_ranks_df = skew_join(user_ngrams_df, rankings_df, ["segment", "ngram"])
    unsearched_ranks_df = _get_top_unsearched_ranks(
        users_df, searched_ranks_df, num_picks
    )
    return skew_join(unsearched_ranks_df, rankings_df, ["segment", "place"]).select(
        "user_id", "pick_rank", "ngram"
    )


def cluster_users_by_interest(
    user_ngrams_df: DataFrame, num_segments: int, seed: int, max_iterations: int
) -> DataFrame:
    """Cluster users by their n-gram tokens, returning ``user_id``, ``num_searched``, ``segment``.

    If there are fewer distinct profiles than segments, each profile gets its own segment.
    """
    profiles_df = checkpoint(
        user_ngrams_df.select(
            "user_id", F.posexplode(F.split("ngram", " ")).alias("offset", "token")
        )
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("offset") == 0).alias("num_searched"),
            token_buckets("token", NUM_INTEREST_FEATURES).alias("terms"),
        )
    )
    if profiles_df.isEmpty():
        return profiles_df.select("user_id", "num_searched", F.lit(0).alias("segment"))
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_INTEREST_FEATURES,
            binary=True,
        ),
        KMeans(
            k=num_segments, distanceMeasure="cosine", maxIter=max_iterations, seed=seed
        ),
    ]
    model = Pipeline(stages=stages).fit(profiles_df)
    if model.stages[-1].summary.numIter >= max_iterations:
        logger.warning(
            "taste segments were still moving after max_iterations=%d", max_iterations
        )
    segment = F.col("prediction").alias("segment")
    return model.transform(profiles_df).select("user_id", "num_searched", segment)


def _get_top_unsearched_ranks(
    users_df: DataFrame, searched_ranks_df: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` segment ranks each user has not searched, numbered by ``pick_rank``.

    Each such rank is within ``k`` positions after the start of the ranking or a searched rank,
    and is at most ``num_searched + k``.
    """
    rank = F.col("place")
    excluded_ranks_df = searched_ranks_df.where(rank <= F.col("num_searched") + k)
    start_ranks_df = users_df.withColumn("place", F.lit(0)).unionByName(
        excluded_ranks_df.drop("ngram")
    )
    return (
        start_ranks_df.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(k))))
        .groupBy("user_id", "segment", (rank + F.col("step")).alias("place"))
        .agg(F.min("step").alias("behind_taken"))
        .where(F.col("behind_taken") > 0)
        .transform(first_rows, k, ["user_id"], ["place"], "pick_rank")
    )
