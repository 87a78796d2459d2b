"""Forecast daily user counts per n-gram from historical activity."""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.scores import is_converted
from trendloom.functions.times import utc_date
from trendloom.operators.phrases import daily_distinct_users, explode_distinct_bigrams
from trendloom.operators.searches import filter_by_date_range
from trendloom.period import FIRST_DAY, LAST_DAY, date_range
from trendloom.plans.history.tables import attributed_searches, clean_searches
from trendloom.sources.scratch import checkpoint

# Hyperparameter grid: the daily decay factor and the weight of the median in the blend.
DECAYS = (0.3, 0.5, 0.7)
MEDIAN_WEIGHTS = (0.25, 0.5, 0.75)


def fit_least_squares(
    train_df: DataFrame, feature_cols: list[str], target_col: str
) -> DataFrame:
    """Return the least-squares coefficients and intercept, or no rows if the input is empty.

    Builds the normal equations in a single pass. If there are multiple solutions, one is returned.
    """
    terms = [*(F.col(name).cast("double") for name in feature_cols), F.lit(1.0)]
    product_sums = F.array(
        *(F.array(*(F.sum(a * b) for b in [*terms, F.col(target_col)])) for a in terms)
    )
    num_examples, equations = train_df.agg(F.count("*"), product_sums).first()
    coefficients = []
    if num_examples:
        xtx = np.array(equations)[:, :-1]
        xty = np.array(equations)[:, -1]
        # Scale the terms first so that large counts do not numerically dominate the intercept.
        norms = np.sqrt(np.maximum(xtx.diagonal(), 1))
        weights = np.linalg.lstsq(xtx / np.outer(norms, norms), xty / norms)[0] / norms
        coefficients = list(zip([*feature_cols, "intercept"], weights.tolist()))
    coefficients_df = train_df.sparkSession.createDataFrame(
        coefficients, "term string, weight double"
    )
    return coefficients_df.withColumn("num_examples", F.lit(num_examples).cast("long"))


def fit_engagement_weights(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Fit click and save weights to predict each bigram's converting users on the next day.

    ``last_day`` is used only as the target for the previous day.
    """
    is_image_area = F.col("is_image_area")
    features = {
        "plain_clicks": F.when(~is_image_area, F.col("clicked_at")),
        "plain_saves": F.when(~is_image_area, F.col("saved_at")),
        "area_clicks": F.when(is_image_area, F.col("clicked_at")),
        "area_saves": F.when(is_image_area, F.col("saved_at")),
    }
    # The window is applied after aggregating to one row per n-gram and day.
    next_day_window = (
        Window.partitionBy("ngram").orderBy(F.unix_date("day")).rangeBetween(1, 1)
    )
    train_df = (
        filter_by_date_range(
            attributed_searches(spark, source_dir), first_day, last_day
        )
        .where(is_converted())
        .transform(explode_distinct_bigrams)
        .groupBy("ngram", utc_date("created_at").alias("day"))
        .agg(
            F.count_distinct("user_id").alias("users"),
            *(F.count(event_time).alias(name) for name, event_time in features.items()),
        )
        .withColumn(
            "next_users", F.coalesce(F.sum("users").over(next_day_window), F.lit(0))
        )
        .where(F.col("day") < last_day)
    )
    return fit_least_squares(train_df, list(features), "next_users")


def forecast_level(history: list[Column], decay: float, median_weight: float) -> Column:
    """Blend a series' median, which is robust to spikes, with its exponentially weighted mean."""
    weights = [decay**lag for lag in reversed(range(len(history)))]
    weighted_mean = sum(
        value * weight for value, weight in zip(history, weights)
    ) / sum(weights)
    median = F.sort_array(F.array(history))[len(history) // 2]
    return median * median_weight + weighted_mean * (1 - median_weight)


def ngram_audience_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    horizon: int = 3,
    min_audience: int = 20,
) -> DataFrame:
    """Forecast daily users per frequent bigram for the last ``horizon`` days from earlier data.

    Hyperparameters are selected by backtesting on the end of the training period. The output
    includes actual user counts for comparison with the forecasts.
    """
    days = date_range(first_day, last_day)
    if len(days) <= 2 * horizon:
        raise ValueError(
            f"forecasting {horizon} days needs more than {horizon} earlier ones"
        )
    users_by_day = {day: F.col(f"`{day}`") for day in days}
    history = [users_by_day[day] for day in days[:-horizon]]
    forecast_days = days[-horizon:]
    series_df = checkpoint(
        daily_distinct_users(
            filter_by_date_range(clean_searches(spark, source_dir), first_day, last_day)
        )
        .groupBy("ngram")
        .pivot("search_date", days)
        .sum("num_users")
        .fillna(0)
        .where(sum(history) >= min_audience)
    )

    def backtest_error(decay: float, median_weight: float) -> Column:
        level = forecast_level(history[:-horizon], decay, median_weight)
        return F.sum(sum(F.abs(level - actual) for actual in history[-horizon:]))

    param_grid = list(product(DECAYS, MEDIAN_WEIGHTS))
    errors = series_df.agg(*(backtest_error(*params) for params in param_grid)).first()
    _, best_params = min(zip(errors, param_grid))

    actuals = F.map_from_arrays(
        F.lit(forecast_days), F.array([users_by_day[day] for day in forecast_days])
    )
    return (
        series_df.withColumn("forecast_users", forecast_level(history, *best_params))
        .select("*", F.explode(actuals).alias("forecast_date", "actual_users"))
        .select("ngram", "forecast_date", "forecast_users", "actual_users")
    )
