"""Build a ranked, normalised trend table from raw logs as a single lazy plan."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.operators.attribution import (
    attribute,
    attribute_in_views,
    collapse_searches,
    earliest_conversions,
)
from trendloom.operators.phrases import explode_ngrams
from trendloom.operators.ranking import top_k
from trendloom.operators.scoring import engagement_score, normalize_scores
from trendloom.operators.searches import (
    SEARCH_KEY_COLUMNS,
    VisibilityPredicate,
    assign_to_runs,
    clean,
    decode_view_ids,
    add_view_ids,
    search_id,
    search_identity,
    filter_by_lookback,
)
from trendloom.period import Cadence
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import Logs
from trendloom.sources.schemas import TREND_COLUMNS


def filter_logs_for_live_run(
    logs: Logs, as_of: datetime, settings: TrendSettings = DEFAULT_SETTINGS
) -> Logs:
    """Filter searches and conversions to their lookbacks from ``as_of``, with no upper bound."""
    return Logs(
        filter_by_lookback(logs.searches, settings.lookback_hours, as_of),
        filter_by_lookback(
            logs.conversions, settings.attribution_lookback_hours, as_of
        ),
        logs.excluded,
    )


def assign_logs_to_runs(
    logs: Logs, runs: Cadence, settings: TrendSettings = DEFAULT_SETTINGS
) -> Logs:
    """Assign log rows to each past run whose window contains them, with the run time as ``as_of``.

    Unlike a live run, a replayed run must exclude events after its run time.
    """
    return Logs(
        assign_to_runs(logs.searches, settings.lookback_hours, runs),
        assign_to_runs(logs.conversions, settings.attribution_lookback_hours, runs),
        logs.excluded,
    )


def build_attributed_searches(logs: Logs) -> DataFrame:
    """Return every cleaned search row with the click-out and save attributed to it."""
    return attribute(
        clean(logs.searches, logs.excluded), earliest_conversions(logs.conversions)
    )


def phrase_scores(
    identities: DataFrame,
    settings: TrendSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the counts and score of every n-gram in the given search identities."""
    occurrences = explode_ngrams(identities, [settings.ngrams_n], settings)
    return engagement_score(occurrences, settings, by)


def rank_trends(
    attributed: DataFrame,
    settings: TrendSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a trend table with ``rank`` from attributed searches, optionally per ``by`` group."""
    return (
        collapse_searches(attributed, by)
        .transform(phrase_scores, settings, by)
        .transform(top_k, settings.top_k, by)
        .transform(normalize_scores, by)
    )


def trending_ngrams(
    logs: Logs, as_of: datetime, settings: TrendSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top n-grams by engagement in the lookback window of ``as_of``, in rank order."""
    trends = rank_trends(
        build_attributed_searches(filter_logs_for_live_run(logs, as_of, settings)),
        settings,
    )
    return trends.orderBy("rank").select(*TREND_COLUMNS)


def whole_window(as_of: Column) -> Column:
    """Return a visibility predicate that accepts every row in a run's windows."""
    return F.lit(True)


def replay_searches(
    logs: Logs, runs: Cadence, settings: TrendSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the attributed searches of past runs, keyed by ``as_of``, for ``collapse_searches``."""
    return decode_view_ids(
        _attribute_searches_per_view(logs, runs, settings, [whole_window]), runs, 1
    )


def replay_trends(
    logs: Logs,
    runs: Cadence,
    settings: TrendSettings = DEFAULT_SETTINGS,
    variants: Sequence[VisibilityPredicate] = (whole_window,),
) -> DataFrame:
    """Recompute the ranked trend tables of past runs, keyed by ``as_of`` and ``variant``.

    Each of ``variants`` applies its own visibility filter. All share one pass over the logs.
    """
    attributed = _attribute_searches_per_view(logs, runs, settings, variants)
    return decode_view_ids(
        rank_trends(attributed, settings, ["view"]), runs, len(variants)
    )


def get_top_bigrams(
    identities: DataFrame, count: int = DEFAULT_SETTINGS.top_k
) -> DataFrame:
    """Return the top ``count`` bigrams by score, with ``rank``. Small enough to broadcast."""
    return top_k(phrase_scores(identities), count)


def _attribute_searches_per_view(
    logs: Logs,
    runs: Cadence,
    settings: TrendSettings,
    variants: Sequence[VisibilityPredicate],
) -> DataFrame:
    """Return each search's identity, type and attribution, once per ``view`` that contains it.

    Searches are attributed and repartitioned by ``search_id`` before being exploded into views.
    Aggregating the exploded rows then needs no further shuffle, however much the windows overlap.
    """
    searches = clean(logs.searches, logs.excluded)
    attributed = attribute_in_views(
        add_view_ids(searches, settings.lookback_hours, runs, variants),
        add_view_ids(
            logs.conversions, settings.attribution_lookback_hours, runs, variants
        ),
    )
    return (
        attributed.select(
            *SEARCH_KEY_COLUMNS, "is_image_area", "views", "clicked_at", "saved_at"
        )
        .repartition(search_id())
        .transform(search_identity)
        .select("*", F.posexplode_outer("views").alias("place", "view"))
        .withColumns(
            {name: F.get(name, "place") for name in ("clicked_at", "saved_at")}
        )
        .drop("views", "place")
    )
