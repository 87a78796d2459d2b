"""Logistic regression models for search conversion and exclusion list membership."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import is_converted
from trendloom.functions.text import clean_tokens, ngrams, normalize, token_buckets
from trendloom.functions.times import time_bucket, utc_date
from trendloom.operators.searches import drop_null_users, flag_listed
from trendloom.period import HOUR, RECENT_START, as_utc
from trendloom.plans.history.tables import attributed_searches
from trendloom.sources.logs import read_events, read_exclusions
from trendloom.sources.schemas import EVENT_LOGS, SEARCH_LOGS
from trendloom.sources.scratch import checkpoint, new_scratch_path

NUM_QUERY_FEATURES = 2**16
NUM_ACCOUNT_FEATURES = 2**14
# Thresholds for binarizing the fraction of a user's events that match each behavior.
BEHAVIOR_THRESHOLDS = (0.0, 0.1, 0.25, 0.5)

logger = logging.getLogger(__name__)


def fit_classifier(
    train_df: DataFrame, num_features: int, max_iterations: int, shrinkage: float
) -> PipelineModel:
    """Fit a logistic regression of ``label`` on binary features hashed from ``terms``.

    Rows are weighted by ``weight``. ``shrinkage`` is the precision of a Gaussian prior on each
    coefficient, so regularization weakens with more data. Laplace smoothing (one featureless
    example per class) keeps the base rate strictly between 0 and 1 even if a class is missing.
    """
    prior_df = train_df.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
        F.array().alias("terms"),
    )
    train_df = train_df.select(prior_df.columns).unionByName(prior_df)
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=shrinkage / total_weight,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        logger.warning(
            "the fit had not converged after max_iterations=%d", max_iterations
        )
    return model


def conversion_propensity(
    spark: SparkSession,
    source_dir: str,
    model_path: str | None = None,
    train_until: datetime = RECENT_START,
    max_iterations: int = 40,
) -> DataFrame:
    """Train a conversion model on query text and search type, and score the holdout period.

    The model is saved to ``model_path``, which must not exist yet, and reloaded for scoring.
    The output includes actual outcomes for comparison with the predictions.
    """
    num_searches = F.col("num_searches")
    num_converted = F.col("num_converted")
    search_type = F.format_string("is_image_area=%s", "is_image_area")
    outcomes_df = checkpoint(
        attributed_searches(spark, source_dir)
        .where(F.col("item_id").isNotNull())
        .withColumn("is_held_out", F.col("created_at") >= as_utc(train_until))
        .groupBy("is_held_out", "text", "is_image_area")
        .agg(
            F.count("*").alias("num_searches"),
            F.count_if(is_converted()).alias("num_converted"),
        )
        .withColumn("tokens", clean_tokens("text"))
        .withColumn(
            "terms",
            F.concat("tokens", ngrams(F.col("tokens"), 2), F.array(search_type)),
        )
    )
    label_counts = F.create_map(
        F.lit(1.0), num_converted, F.lit(0.0), num_searches - num_converted
    )
    train_df = (
        outcomes_df.where(~F.col("is_held_out"))
        .select("terms", F.explode(label_counts).alias("label", "weight"))
        .where(F.col("weight") > 0)
    )
    model_path = model_path or new_scratch_path(spark)
    fit_classifier(train_df, NUM_QUERY_FEATURES, max_iterations, shrinkage=20).save(
        model_path
    )

    scored_df = PipelineModel.load(model_path).transform(
        outcomes_df.where("is_held_out")
    )
    return scored_df.select(
        "text",
        "is_image_area",
        num_searches,
        num_converted,
        _positive_class_probability("probability"),
    )


def build_account_features(events_df: DataFrame) -> DataFrame:
    """Build ``terms`` from query tokens, activity times and event types per user with searches."""
    hour = F.pmod(time_bucket("created_at", HOUR), F.lit(24))
    behavior_conditions = {
        **{
            f"hours from {start}": hour.between(start, start + 1)
            for start in range(0, 24, 2)
        },
        **{log: F.col("source") == log for log in EVENT_LOGS},
        "weekend": F.weekday(utc_date("created_at")) >= 5,
    }
    indicators = [
        F.when(
            F.count_if(condition) > F.count("*") * threshold, f"{name} > {threshold}"
        )
        for name, condition in behavior_conditions.items()
        for threshold in BEHAVIOR_THRESHOLDS
    ]
    events_df = drop_null_users(events_df)
    behavior_df = events_df.groupBy("user_id").agg(
        F.array_compact(F.array(indicators)).alias("habits")
    )
    tokens_df = (
        events_df.where(F.col("source").isin(*SEARCH_LOGS))
        .select(
            "user_id", F.explode_outer(clean_tokens(normalize("text"))).alias("token")
        )
        .groupBy("user_id")
        .agg(
            token_buckets("token", NUM_ACCOUNT_FEATURES)
            .cast("array<string>")
            .alias("words")
        )
    )
    terms = F.concat("habits", "words").alias("terms")
    return behavior_df.join(tokens_df, "user_id").select("user_id", terms)


def exclusion_lookalikes(
    spark: SparkSession, source_dir: str, num_folds: int = 3, max_iterations: int = 40
) -> DataFrame:
    """Score each user's similarity to excluded accounts to find gaps in the exclusion list.

    Scores are out-of-fold predictions: each fold is scored by a model trained on the other
    folds to avoid label leakage.
    """
    features_df = build_account_features(read_events(spark, source_dir))
    users_df = checkpoint(
        flag_listed(features_df, read_exclusions(spark, source_dir))
        .withColumns({"label": F.col("is_listed").cast("double"), "weight": F.lit(1.0)})
        .withColumn("fold", F.pmod(F.xxhash64("user_id"), F.lit(num_folds)))
    )

    def score_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        model = fit_classifier(
            users_df.where(~in_fold), NUM_ACCOUNT_FEATURES, max_iterations, shrinkage=3
        )
        scored_df = model.transform(users_df.where(in_fold))
        return scored_df.select(
            "user_id", "is_listed", _positive_class_probability("score")
        )

    return reduce(DataFrame.unionByName, map(score_fold, range(num_folds)))


def _positive_class_probability(output_col: str) -> Column:
    """Return the predicted probability of the positive class."""
    return vector_to_array(F.col("probability"))[1].alias(output_col)
