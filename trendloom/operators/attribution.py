"""Attribution of click-outs and saves to the searches that led to them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.scores import conversion_weight, image_factor
from trendloom.operators.joins import skew_join
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings

USER_ITEM_KEY = ("user_id", "item_id")
FIRST_CONVERSION_TIME_COLUMNS = ("first_click_at", "first_save_at")
FIRST_CONVERSION_SCHEMA = (
    "user_id string, item_id string, first_click_at timestamp, first_save_at timestamp"
)


def filter_attributable(conversions: DataFrame) -> DataFrame:
    """Drop conversions with a null user, item or timestamp, since no search can match them."""
    return conversions.where(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("created_at").isNotNull()
    )


def earliest_conversions(conversions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first click-out and first save timestamps for each user and item."""

    def min_timestamp(source: str) -> Column:
        return F.min(F.when(F.col("source") == source, F.col("created_at")))

    return (
        filter_attributable(conversions)
        .groupBy(*by, *USER_ITEM_KEY)
        .agg(
            min_timestamp("click_out").alias("first_click_at"),
            min_timestamp("saved").alias("first_save_at"),
        )
    )


def changed_first_conversions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert: user-item pairs that are new or have an earlier timestamp.

    Both inputs have one row per user and item, and the result has the earliest timestamps of the
    two. Extra columns of ``existing`` are passed through, and are null for new pairs.
    """
    previous = existing.withColumnsRenamed(
        {name: f"old_{name}" for name in FIRST_CONVERSION_TIME_COLUMNS}
    )
    merged = incoming.join(previous, list(USER_ITEM_KEY), "left").withColumns(
        {name: F.least(name, f"old_{name}") for name in FIRST_CONVERSION_TIME_COLUMNS}
    )
    same_click = F.equal_null("first_click_at", "old_first_click_at")
    same_save = F.equal_null("first_save_at", "old_first_save_at")
    return merged.where(~(same_click & same_save)).drop(
        "old_first_click_at", "old_first_save_at"
    )


def attribute(
    searches: DataFrame, first_conversions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``clicked_at`` and ``saved_at`` to every search row, from ``earliest_conversions``.

    A row is credited if the first conversion for its user and item is at or after the search. Only
    the first is checked, so a conversion before the search masks all later ones. Excluded users
    need not be removed from ``first_conversions``: their searches are already filtered out.
    """

    def attributed_time(time_col: str) -> Column:
        return F.when(F.col(time_col) >= F.col("created_at"), F.col(time_col))

    return skew_join(searches, first_conversions, [*by, *USER_ITEM_KEY], "left").select(
        *searches.columns,
        attributed_time("first_click_at").alias("clicked_at"),
        attributed_time("first_save_at").alias("saved_at"),
    )


def attribute_in_views(searches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Attribute conversions like ``attribute``, separately per view in both inputs' ``views``.

    ``clicked_at`` and ``saved_at`` are arrays aligned with ``views``, or null if the user and item
    have no conversions. Rows are not exploded per view. Conversions with the same views are
    pre-aggregated to the earliest, so the list collected per user and item does not grow with the
    number of conversions.
    """

    def attributed_times(time_col: str) -> Column:
        def min_timestamp(view: Column) -> Column:
            in_view = F.filter(
                "firsts", lambda entry: F.array_contains(entry["views"], view)
            )
            return F.array_min(in_view[time_col])

        first_times = F.when(
            F.col("firsts").isNotNull(), F.transform("views", min_timestamp)
        )
        return F.transform(
            first_times, lambda ts: F.when(ts >= F.col("created_at"), ts)
        )

    first_conversions = (
        earliest_conversions(conversions, ["views"])
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.collect_list(F.struct("views", *FIRST_CONVERSION_TIME_COLUMNS)).alias(
                "firsts"
            )
        )
    )
    return skew_join(searches, first_conversions, USER_ITEM_KEY, "left").select(
        *searches.columns,
        attributed_times("first_click_at").alias("clicked_at"),
        attributed_times("first_save_at").alias("saved_at"),
    )


def collapse_searches(attributed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per ``search_id``, counting rows with attributed clicks and saves.

    An id found in both logs counts as an image-area search. If unescaped pipes make different users
    or texts collide on one id, the minimum of each is used.

    The user and the text are a prefix and a suffix of ``search_id``, so only their lengths are
    aggregated. Unlike strings, lengths need no sort and add little to the shuffle. Only the rare
    ids with extra pipes can have multiple texts, and these get a second aggregation on strings.
    """
    count_cols = ("num_rows", "num_click_out_events", "num_save_events")
    has_extra_pipes = F.substring_index("search_id", "|", 3) != F.col("search_id")
    per_text = attributed.groupBy(*by, "search_id", F.length("text")).agg(
        F.left("search_id", F.min(F.length("user_id"))).alias("user_id"),
        F.right("search_id", F.min(F.length("text"))).alias("text"),
        F.bool_or("is_image_area").alias("is_image_area"),
        *(
            F.count(col).alias(name)
            for col, name in zip(("*", "clicked_at", "saved_at"), count_cols)
        ),
        F.bool_or(has_extra_pipes).alias("has_extra_pipes"),
    )
    merged = (
        per_text.where("has_extra_pipes")
        .groupBy(*by, "search_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("text").alias("text"),
            F.bool_or("is_image_area").alias("is_image_area"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
    return (
        per_text.where(~F.col("has_extra_pipes")).select(merged.columns).union(merged)
    )


def with_engagement_weight(
    searches: DataFrame, settings: TrendSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``engagement_weight``: weighted clicks and saves, scaled for image-area searches."""
    weight = conversion_weight(
        F.col("num_click_out_events"), F.col("num_save_events"), settings
    )
    return searches.withColumn("engagement_weight", weight * image_factor(settings))
