"""Backtest how well each daily ranking predicts the phrases users convert on the next day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import utc_date
from trendloom.operators.attribution import collapse_searches
from trendloom.operators.ranking import first_rows
from trendloom.operators.trends import phrase_scores, replay_searches
from trendloom.period import DAY, FIRST_RUN_DATE, LAST_RUN_DATE, Cadence
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import read_logs_for_runs
from trendloom.sources.scratch import checkpoint

RANKING_METRICS = [
    "engagement_score",
    "num_search_query_events",
    "num_converting_users",
]


def trend_backtest(
    spark: SparkSession,
    source_dir: str,
    first_date: date = FIRST_RUN_DATE,
    last_date: date = LAST_RUN_DATE - DAY,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate each day's score ranking and two count-based baselines against the next day.

    A phrase's gain is its number of converting users in the next run, and the ideal ranking is the
    top k by gain. ``num_hits`` counts the ranked phrases that are also in the ideal ranking,
    ``gain_share`` is the fraction of total gain captured, and ``ndcg`` also accounts for order.
    ``gain_share`` and ``ndcg`` are null if the next run has no conversions.
    """
    runs = Cadence.nightly(first_date, last_date + DAY)
    logs = read_logs_for_runs(spark, source_dir, settings, runs.first, runs.last)
    identities = collapse_searches(replay_searches(logs, runs, settings), ["as_of"])
    scored = checkpoint(
        phrase_scores(identities, settings, ["as_of"]).withColumn(
            "as_of_date", utc_date("as_of")
        )
    )
    gains = scored.where(F.col("num_converting_users") > 0).select(
        F.date_sub("as_of_date", 1).alias("as_of_date"),
        "ngram",
        F.col("num_converting_users").alias("gain"),
    )
    ideal_ranking = first_rows(
        gains, settings.top_k, ["as_of_date"], [F.desc("gain"), "ngram"]
    )
    discounted_gain = F.sum(F.col("gain") / F.log2(F.col("rank") + 1))
    gain_totals = (
        ideal_ranking.groupBy("as_of_date")
        .agg(discounted_gain.alias("ideal_discounted"))
        .join(
            gains.groupBy("as_of_date").agg(F.sum("gain").alias("all_gain")),
            "as_of_date",
        )
    )

    join_keys = ["as_of_date", "ngram"]
    group_keys = ["as_of_date", "ranked_by"]
    return (
        scored.where(F.col("as_of_date") <= last_date)
        .unpivot(join_keys, RANKING_METRICS, "ranked_by", "value")
        .transform(first_rows, settings.top_k, group_keys, [F.desc("value"), "ngram"])
        .join(gains, join_keys, "left")
        .join(
            ideal_ranking.select(*join_keys, F.lit(True).alias("is_hit")),
            join_keys,
            "left",
        )
        .fillna({"gain": 0})
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("num_listed"),
            F.count("is_hit").alias("num_hits"),
            F.sum("gain").alias("listed_gain"),
            discounted_gain.alias("discounted"),
        )
        .join(gain_totals, "as_of_date", "left")
        .select(
            *group_keys,
            "num_listed",
            "num_hits",
            (F.col("listed_gain") / F.col("all_gain")).alias("gain_share"),
            (F.col("discounted") / F.col("ideal_discounted")).alias("ndcg"),
        )
    )
