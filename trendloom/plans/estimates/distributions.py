"""Heavy hitters and percentiles in bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import elapsed
from trendloom.operators.phrases import UP_TO_TRIGRAMS, explode_ngrams
from trendloom.plans.history.tables import attributed_searches, clean_searches

# A frequent-items sketch tracking m items over N rows has an error of at most SKETCH_ERROR * N / m.
SKETCH_ERROR = 3.5
# Partial sketches are first merged in this many groups, so that no single task merges them all.
MERGE_GROUPS = 256


def approx_frequent_ngrams(
    spark: SparkSession, source_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the n-grams that make up at least ``share`` of all n-grams of the same length.

    Each task keeps one frequent-items sketch per length, so the long tail is never shuffled. The
    error is at most ``share / 4``, and the threshold is lowered by that amount: no qualifying
    n-gram is missed, and none below ``share / 2`` is reported.
    """
    tolerance = share / 4
    threshold = share - tolerance
    max_results = math.ceil(2 / share)
    max_items_tracked = math.ceil(SKETCH_ERROR / tolerance)
    sketch = F.expr(f"approx_top_k_accumulate(ngram, {max_items_tracked})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})")
    frequent_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_results)
    )
    return (
        explode_ngrams(clean_searches(spark, source_dir), UP_TO_TRIGRAMS)
        .groupBy("n", F.spark_partition_id() % MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("occurrences"))
        .groupBy("n")
        .agg(
            frequent_items.alias("frequent"),
            F.sum("occurrences").alias("total_occurrences"),
        )
        .select(
            "n",
            F.inline("frequent").alias("ngram", "approx_occurrences"),
            "total_occurrences",
        )
        .where(F.col("approx_occurrences") >= F.col("total_occurrences") * threshold)
    )


def approx_conversion_delays(
    spark: SparkSession, source_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles of the delay in seconds from a search to its attributed click or save.

    Use these to size the attribution window. Each estimate is an observed delay with a relative
    rank error of at most ``rank_error``.
    """
    delays = [
        elapsed("created_at", "clicked_at").alias("click_out"),
        elapsed("created_at", "saved_at").alias("saved"),
    ]
    percentiles = F.percentile_approx(
        "delay", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        attributed_searches(spark, source_dir)
        .unpivot("is_image_area", delays, "source", "delay")
        .where(F.col("delay").isNotNull())
        .groupBy("source", "is_image_area")
        .agg(
            F.count("*").alias("num_delays"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(["p50", "p90", "p99"])
            ),
            F.max("delay").alias("max_delay"),
        )
    )
