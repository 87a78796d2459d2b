"""Column expressions for computing the engagement score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.settings import DEFAULT_SETTINGS, TrendSettings


def is_converted() -> Column:
    """Return whether an attributed search row has a click or a save."""
    return F.col("clicked_at").isNotNull() | F.col("saved_at").isNotNull()


def has_conversions() -> Column:
    """Return whether a search, aggregated by ``search_id``, has any clicks or saves."""
    return F.col("num_click_out_events") + F.col("num_save_events") > 0


def conversion_weight(
    clicks: Column, saves: Column, settings: TrendSettings = DEFAULT_SETTINGS
) -> Column:
    """Return the weighted sum of clicks and saves, before the image-area multiplier."""
    click_weight = settings.click_out_multiplier
    save_weight = settings.saved_item_multiplier
    return clicks * float(click_weight) + saves * float(save_weight)


def row_weight(settings: TrendSettings = DEFAULT_SETTINGS) -> Column:
    """Return an attributed search row's conversion weight, before the image-area multiplier."""
    clicked, saved = (
        F.col(name).isNotNull().cast("int") for name in ("clicked_at", "saved_at")
    )
    return conversion_weight(clicked, saved, settings)


def image_factor(settings: TrendSettings = DEFAULT_SETTINGS) -> Column:
    """Return the image-area multiplier for rows flagged ``is_image_area``, and 1 otherwise."""
    return F.when(
        F.col("is_image_area"), float(settings.image_area_multiplier)
    ).otherwise(1.0)


def total_weight(settings: TrendSettings = DEFAULT_SETTINGS) -> Column:
    """Compute a phrase's total engagement weight from its aggregated counts.

    Weights are applied to integer totals rather than summed row by row, so fractional
    weights give the same scores and ties regardless of partitioning.
    """
    area_clicks = F.col("area_clicks")
    area_saves = F.col("area_saves")
    non_area_weight = conversion_weight(
        F.col("num_click_out_events") - area_clicks,
        F.col("num_save_events") - area_saves,
        settings,
    )
    area_weight = conversion_weight(area_clicks, area_saves, settings)
    return non_area_weight + area_weight * float(settings.image_area_multiplier)


def phrase_score(settings: TrendSettings = DEFAULT_SETTINGS) -> Column:
    """Multiply total weight by distinct converting users, to favor reach over one heavy user."""
    return total_weight(settings) * F.col("num_converting_users")
