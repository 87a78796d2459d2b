"""Incremental refresh of the stored bigram statistics from newly arrived rows."""

import operator
from collections.abc import Callable
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.incremental import PhraseStateStore
from trendloom.period import DAY, PERIOD_END, as_utc
from trendloom.sources.logs import Logs, read_logs, search_log_name
from trendloom.sources.schemas import COUNT_COLUMNS, EVENT_LOGS, SEARCH_LOGS
from trendloom.sources.scratch import new_scratch_path
from trendloom.sources.tables import StoredTable

EVENT_SCHEMA = (
    "source string, created_at timestamp, user_id string, item_id string, text string, "
    "search_image_url string, is_image_area boolean, arrived_at timestamp"
)


class HighWatermark(NamedTuple):
    """A log's latest arrival timestamp in epoch microseconds, and the row count at that time."""

    stamp: int
    rows: int


def merge_arrivals(state_store: PhraseStateStore, logs: Logs) -> None:
    """Merge unprocessed rows into the state store.

    Each batch first persists its *frontier*: the rows at each log's ``arrived_at`` high watermark.
    This lets the next run resume each log, even among rows that share the watermark timestamp, and
    replay an interrupted batch with the same rows. Within a log, the loader must make rows visible
    in non-decreasing ``arrived_at`` order.
    """
    frontier = StoredTable(
        logs.searches.sparkSession, f"{state_store.path}/frontier", EVENT_SCHEMA
    )
    events = (
        logs.searches.withColumn("source", search_log_name())
        .unionByName(logs.conversions, allowMissingColumns=True)
        .select(frontier.schema.names)
    )
    _merge_last_batch(state_store, frontier, events, logs.excluded)

    old_watermarks = _get_high_watermarks(frontier.read())
    new_watermarks = _get_high_watermarks(
        events.where(
            _compare_to_watermark(operator.ge, old_watermarks, without_mark=True)
        )
    )
    if advanced := {
        source: hwm
        for source, hwm in new_watermarks.items()
        if hwm != old_watermarks.get(source)
    }:
        unchanged_rows = frontier.read().where(~F.col("source").isin(*advanced))
        frontier.replace(
            events.where(_compare_to_watermark(operator.eq, advanced)).union(
                unchanged_rows
            )
        )
        _merge_last_batch(state_store, frontier, events, logs.excluded)


def diff_scores(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of phrase scores."""
    metrics = F.struct(*COUNT_COLUMNS, "engagement_score")
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_scores.select("ngram", metrics.alias("old"))
        .join(new_scores.select("ngram", metrics.alias("new")), "ngram", "full")
        .where(~F.equal_null("old", "new"))
        .select(
            "ngram",
            change_type.alias("change"),
            F.col("old.engagement_score").alias("old_score"),
            "new.*",
        )
    )


def refresh_ngram_stats(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    initial_load_until: datetime = PERIOD_END - DAY,
) -> DataFrame:
    """Merge newly arrived rows into the stored bigram statistics, and return the changes.

    If the warehouse has no statistics yet, first run an initial load of the rows that arrived
    before ``initial_load_until``.
    """
    logs = read_logs(spark, source_dir)
    state_store = PhraseStateStore(
        spark, f"{warehouse or new_scratch_path(spark)}/bigram_stats"
    )
    if state_store.last_finished() is None:
        merge_arrivals(
            state_store, logs.where(F.col("arrived_at") < as_utc(initial_load_until))
        )
    old_scores = state_store.scores()
    merge_arrivals(state_store, logs)
    return diff_scores(old_scores, state_store.scores())


def _merge_last_batch(
    state_store: PhraseStateStore,
    frontier: StoredTable,
    events: DataFrame,
    excluded: DataFrame,
) -> None:
    """Merge the rows between the last two frontiers, unless that batch is already committed."""
    batch_id = frontier.last_version()
    if batch_id == state_store.last_finished():
        return
    old_frontier = frontier.read(before=batch_id)
    new_frontier = frontier.read()
    old_watermarks = _get_high_watermarks(old_frontier)
    below_watermark = events.where(
        _compare_to_watermark(operator.lt, _get_high_watermarks(new_frontier))
    )
    boundary_rows = (
        below_watermark.where(_compare_to_watermark(operator.eq, old_watermarks))
        .union(new_frontier)
        .exceptAll(old_frontier)
    )
    batch = below_watermark.where(
        _compare_to_watermark(operator.gt, old_watermarks, without_mark=True)
    ).union(boundary_rows)
    is_search = F.col("source").isin(*SEARCH_LOGS)
    state_store.merge(
        Logs(batch.where(is_search), batch.where(~is_search), excluded), batch_id
    )


def _get_high_watermarks(events: DataFrame) -> dict[str, HighWatermark]:
    arrival_counts = events.groupBy(
        "source", F.unix_micros("arrived_at").alias("stamp")
    ).count()
    watermarks = arrival_counts.groupBy("source").agg(
        F.max("stamp"), F.max_by("count", "stamp")
    )
    return {source: HighWatermark(*fields) for source, *fields in watermarks.collect()}


def _compare_to_watermark(
    compare: Callable[[Column, Column], Column],
    watermarks: dict[str, HighWatermark],
    without_mark: bool = False,
) -> Column:
    """Build a predicate comparing each row's ``arrived_at`` to its source's high watermark."""

    def build_predicate(source: str) -> Column:
        if source not in watermarks:
            return F.lit(without_mark)
        return compare(
            F.col("arrived_at"), F.timestamp_micros(F.lit(watermarks[source].stamp))
        )

    return reduce(
        operator.or_,
        (
            (F.col("source") == source) & build_predicate(source)
            for source in EVENT_LOGS
        ),
    )
