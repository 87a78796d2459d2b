"""Filters and normalisation for log rows. These support both batch and streaming DataFrames."""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.text import normalize, trim
from trendloom.functions.times import run_numbers, run_time, shift_timestamp
from trendloom.operators.joins import skew_join
from trendloom.period import DAY, HOUR, Cadence, as_utc, midnight

SEARCH_KEY_COLUMNS = ("user_id", "search_image_url", "text")

# Maps a run's timestamp to a predicate for which log rows in its window are visible to it.
VisibilityPredicate = Callable[[Column], Column]


def drop_null_users(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``. The empty string is a valid user ID."""
    return rows.where(F.col("user_id").isNotNull())


def drop_undated(rows: DataFrame) -> DataFrame:
    """Drop rows without an event time."""
    return rows.where(F.col("created_at").isNotNull())


def drop_blank_text(searches: DataFrame) -> DataFrame:
    """Drop searches whose text is null or only whitespace."""
    return searches.where(trim("text") != "")


def normalize_text(searches: DataFrame) -> DataFrame:
    """Trim and lower-case ``text``."""
    return searches.withColumn("text", normalize("text"))


def search_identity(searches: DataFrame) -> DataFrame:
    """Add ``search_id``: user ID, image URL and normalised text joined by unescaped pipes."""
    return searches.withColumn("search_id", search_id())


def search_id() -> Column:
    """Return the composite key of a search row. Expects ``text`` to be normalised."""
    return F.concat_ws(
        "|", *(F.coalesce(name, F.lit("")) for name in SEARCH_KEY_COLUMNS)
    )


def has_null_exclusion(excluded: DataFrame) -> Column:
    """Check whether the exclusion list contains a null, which could match any user."""
    return excluded.where(F.col("user_id").isNull()).exists()


def exclude_users(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows with a null or excluded user. A null in the exclusion list drops every row.

    This is SQL's ``NOT IN``, implemented as an anti join because Spark runs ``NOT IN`` by
    broadcasting the list regardless of its size.
    """
    excluded_ids = excluded.select("user_id").distinct()
    candidates = drop_null_users(rows).where(~has_null_exclusion(excluded))
    return skew_join(candidates, excluded_ids, ["user_id"], "left_anti").select(
        rows.columns
    )


def flag_listed(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Add ``is_listed``: whether ``user_id`` exactly matches an exclusion list entry."""
    excluded_ids = (
        excluded.select("user_id").distinct().withColumn("is_listed", F.lit(True))
    )
    return skew_join(rows, excluded_ids, ["user_id"], "left").fillna(
        {"is_listed": False}
    )


def clean(searches: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop undated, blank, anonymous and excluded searches, normalise text and add ``search_id``."""
    return (
        searches.transform(drop_undated)
        .transform(drop_blank_text)
        .transform(exclude_users, excluded)
        .transform(normalize_text)
        .transform(search_identity)
    )


def filter_by_lookback(rows: DataFrame, hours: int, as_of: datetime) -> DataFrame:
    """Keep rows created at most ``hours`` before ``as_of``. Rows dated after it are also kept."""
    return rows.where(F.col("created_at") >= as_utc(as_of) - hours * HOUR)


def filter_by_date_range(rows: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Keep rows created on the UTC days from ``first_day`` through ``last_day``."""
    created_at = F.col("created_at")
    return rows.where(
        (created_at >= midnight(first_day)) & (created_at < midnight(last_day + DAY))
    )


def assign_to_runs(rows: DataFrame, hours: int, runs: Cadence) -> DataFrame:
    """Explode each row into one per run ``as_of`` whose ``[as_of - hours, as_of)`` contains it."""
    created_at = F.col("created_at")
    in_range = filter_by_lookback(rows, hours, runs.first).where(created_at < runs.last)
    run_ids = run_numbers(
        runs, after=created_at, until=shift_timestamp(created_at, hours * HOUR)
    )
    exploded = in_range.withColumn("run", F.explode(run_ids))
    return exploded.withColumn("as_of", run_time(runs, F.col("run"))).drop("run")


def add_view_ids(
    rows: DataFrame, hours: int, runs: Cadence, variants: Sequence[VisibilityPredicate]
) -> DataFrame:
    """Like ``assign_to_runs``, but add a ``views`` array of view IDs instead of exploding rows.

    A run has one view for each of ``variants``. View IDs start at 0 and are ordered by run, then
    by variant. Rows that belong to no view are dropped.
    """

    def get_view_ids(variant: int) -> Column:
        matching_runs = F.filter(
            run_ids, lambda run: variants[variant](run_time(runs, run))
        )
        return F.transform(
            matching_runs, lambda run: (run * len(variants) + variant).cast("int")
        )

    created_at = F.col("created_at")
    in_range = filter_by_lookback(rows, hours, runs.first).where(created_at < runs.last)
    run_ids = F.col("views")
    return (
        in_range.withColumn(
            "views",
            run_numbers(runs, created_at, shift_timestamp(created_at, hours * HOUR)),
        )
        .withColumn(
            "views", F.array(F.concat(*map(get_view_ids, range(len(variants)))))
        )
        # Wrapping and exploding stops the optimizer from re-evaluating the array in the filter.
        .withColumn("views", F.explode_outer("views"))
        .where(F.size("views") > 0)
    )


def decode_view_ids(rows: DataFrame, runs: Cadence, num_variants: int) -> DataFrame:
    """Replace the ``view`` ID with its run's ``as_of`` and its ``variant`` index."""
    run = F.floor(F.col("view") / num_variants)
    variant = F.col("view") % num_variants
    return rows.withColumns({"as_of": run_time(runs, run), "variant": variant}).drop(
        "view"
    )
