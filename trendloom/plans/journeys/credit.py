"""Conversion funnel and alternative attribution models."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import conversion_weight, is_converted
from trendloom.functions.times import shift_timestamp, utc_date
from trendloom.operators.attribution import USER_ITEM_KEY, filter_attributable
from trendloom.operators.joins import skew_join
from trendloom.operators.ordered import previous_value
from trendloom.operators.phrases import explode_distinct_bigrams
from trendloom.operators.searches import exclude_users
from trendloom.period import HOUR
from trendloom.plans.history.tables import attributed_searches, clean_searches
from trendloom.sources.logs import read_conversions, read_exclusions
from trendloom.sources.scratch import checkpoint


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count searches, clicks, saves and users by day and search origin, with all subtotals."""
    day = F.col("search_date")
    origin = F.col("is_image_area")
    counts = {
        "num_searches": F.count("*"),
        "num_clicked": F.count("clicked_at"),
        "num_saved": F.count("saved_at"),
        "num_converted": F.count_if(is_converted()),
    }
    sums = [F.sum(name).alias(name) for name in counts]
    level = (
        F.when(day.isNotNull() & origin.isNotNull(), "day_origin")
        .when(day.isNotNull(), "day")
        .when(origin.isNotNull(), "origin")
        .otherwise("total")
    )
    user_id = F.col("user_id")
    grouping_sets = [
        [user_id, day, origin],
        [user_id, day],
        [user_id, origin],
        [user_id],
    ]
    # Pre-aggregating per user turns both distinct counts into plain counts.
    return (
        attributed_searches(spark, source_dir)
        .groupBy(user_id, utc_date("created_at").alias("search_date"), origin)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupingSets(grouping_sets, user_id, day, origin)
        .agg(*sums)
        .groupBy(level.alias("level"), day, origin)
        .agg(
            *sums,
            F.count("*").alias("num_users"),
            F.count_if(F.col("num_converted") > 0).alias("num_converting_users"),
        )
        .withColumn("conversion_rate", F.col("num_converted") / F.col("num_searches"))
        .drop("num_converted")
    )


def hidden_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find searches whose next conversion goes unattributed because only the first is scored."""
    key_cols = ["source", *USER_ITEM_KEY]
    conversions = filter_attributable(read_conversions(spark, source_dir))
    first_ts = F.col("first_converted_at")
    last_ts = F.col("last_converted_at")
    event_ts = F.col("created_at")
    repeat_converters = (
        conversions.groupBy(key_cols)
        .agg(
            F.min(event_ts).alias("first_converted_at"),
            F.max(event_ts).alias("last_converted_at"),
        )
        .where(first_ts < last_ts)
    )
    unattributed = (
        skew_join(clean_searches(spark, source_dir), repeat_converters, USER_ITEM_KEY)
        .where((first_ts < event_ts) & (event_ts <= last_ts))
        .select(*key_cols, event_ts, first_ts)
    )
    timeline = (
        skew_join(conversions, repeat_converters, key_cols, "left_semi")
        .select(*key_cols, event_ts)
        .unionByName(unattributed, allowMissingColumns=True)
        .distinct()
    )
    # Sort by descending time, with conversions before searches on ties, so the closest preceding
    # conversion row is the next conversion at or after the search.
    is_search = first_ts.isNotNull()
    descending_order = [-F.unix_micros(event_ts), is_search]
    return (
        previous_value(
            timeline,
            F.when(~is_search, event_ts),
            key_cols,
            descending_order,
            "next_converted_at",
        )
        .where(is_search)
        .select(*key_cols, event_ts.alias("searched_at"), first_ts, "next_converted_at")
    )


def last_touch_attribution(
    spark: SparkSession, source_dir: str, max_delay: timedelta = 48 * HOUR
) -> DataFrame:
    """Attribute each conversion to the latest prior search within ``max_delay``, if there is one.

    Searches and conversions are unioned into one timeline per user and item. This keeps the work
    linear, whereas a join would pair each conversion with every earlier search.
    """
    event_ts = F.col("created_at")
    search_id = F.col("search_id")
    searches = clean_searches(spark, source_dir).where(F.col("item_id").isNotNull())
    conversions = exclude_users(
        filter_attributable(read_conversions(spark, source_dir)),
        read_exclusions(spark, source_dir),
    )
    timeline = (
        searches.unionByName(conversions, allowMissingColumns=True)
        .groupBy(*USER_ITEM_KEY, event_ts, "source")
        .agg(F.min(search_id).alias("search_id"))
    )
    is_conversion = F.col("source").isNotNull()
    touch = F.when(~is_conversion, F.struct(search_id, event_ts.alias("searched_at")))
    is_within_window = F.col("touch.searched_at") >= shift_timestamp(
        event_ts, -max_delay
    )
    # Searches have a null source, so they sort before conversions with the same timestamp.
    return (
        previous_value(timeline, touch, USER_ITEM_KEY, [event_ts, "source"], "touch")
        .where(is_conversion)
        .withColumn("touch", F.when(is_within_window, F.col("touch")))
        .select("source", *USER_ITEM_KEY, event_ts.alias("converted_at"), "touch.*")
    )


def shared_credit_ngrams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute linear attribution per bigram, splitting each conversion evenly over its searches."""
    attributed = checkpoint(
        attributed_searches(spark, source_dir)
        .where(is_converted())
        .groupBy(*USER_ITEM_KEY, "text")
        .agg(F.count("clicked_at").alias("clicked"), F.count("saved_at").alias("saved"))
    )
    user_item_totals = attributed.groupBy(*USER_ITEM_KEY).agg(
        F.sum("clicked").alias("all_clicked"), F.sum("saved").alias("all_saved")
    )

    def sum_credit(count_col: str) -> Column:
        return F.coalesce(
            F.sum(F.try_divide(count_col, f"all_{count_col}")), F.lit(0.0)
        )

    weighted_credit = conversion_weight(F.col("click_credit"), F.col("save_credit"))
    return (
        explode_distinct_bigrams(skew_join(attributed, user_item_totals, USER_ITEM_KEY))
        .groupBy("ngram")
        .agg(
            sum_credit("clicked").alias("click_credit"),
            sum_credit("saved").alias("save_credit"),
        )
        .withColumn("weighted_credit", weighted_credit)
    )
