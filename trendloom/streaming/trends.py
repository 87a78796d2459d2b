"""Streaming n-gram counts, trend alerts and live trend tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import utc_date
from trendloom.operators.incremental import PhraseStateStore
from trendloom.operators.phrases import explode_ngrams
from trendloom.operators.quality import require_quality
from trendloom.operators.ranking import first_rows, top_k
from trendloom.operators.scoring import normalize_scores
from trendloom.operators.trends import filter_logs_for_live_run
from trendloom.period import PERIOD_END, as_utc
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import Logs, read_logs
from trendloom.sources.schemas import TREND_SCHEMA
from trendloom.sources.scratch import new_scratch_path, temporary
from trendloom.sources.tables import NUM_BUCKETS, KeyedTable, StoredTable
from trendloom.streaming.feeds import ALL_AVAILABLE, IngestConfig

WINDOW_COUNT_SCHEMA = (
    "window_start timestamp, window_end timestamp, ngram string, num_occurrences bigint, "
    "num_area_occurrences bigint"
)
FIRST_SEARCHERS_SCHEMA = (
    "search_date date, ngram string, reached_at timestamp, "
    "searchers array<struct<first_at: timestamp, user_id: string>>"
)


def stream_window_ngram_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    ingest: IngestConfig = ALL_AVAILABLE,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Maintain a table of bigram counts per sliding event-time window."""
    warehouse = warehouse or new_scratch_path(spark)
    key = ["window_start", "ngram"]
    part = utc_date("window_start")
    table = KeyedTable(
        spark, f"{warehouse}/window_counts", WINDOW_COUNT_SCHEMA, key, part=part
    )
    counts = (
        explode_ngrams(ingest.clean_searches(spark, source_dir))
        .groupBy(F.window("created_at", length, slide), "ngram")
        .agg(
            F.count("*").alias("num_occurrences"),
            F.count_if("is_image_area").alias("num_area_occurrences"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )

    def upsert_batch(updated_counts: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            # A replayed batch is already stored, but must still run for Spark to commit its state.
            updated_counts.write.format("noop").mode("append").save()
        else:
            table.upsert(updated_counts, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    ingest.run(spark, writer, f"{warehouse}/checkpoints/window_counts")
    return table.read()


def stream_trend_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    ingest: IngestConfig = ALL_AVAILABLE,
    min_users: int = 5,
) -> DataFrame:
    """Record when each bigram reaches ``min_users`` distinct searchers in a UTC day.

    State holds only the ``min_users`` earliest searchers per date and bigram. The result is still
    exact: a user's first search time can only decrease, and the row that lowers it makes an
    evicted user a candidate again.
    """
    warehouse = warehouse or new_scratch_path(spark)
    key = ["search_date", "ngram"]
    part = F.col("search_date")
    table = KeyedTable(
        spark, f"{warehouse}/trend_alerts", FIRST_SEARCHERS_SCHEMA, key, part=part
    )

    def process_batch(searches: DataFrame, batch_id: int) -> None:
        first_searches = (
            explode_ngrams(searches)
            .groupBy(utc_date("created_at").alias("search_date"), "ngram", "user_id")
            .agg(F.min("created_at").alias("first_at"))
        )
        with temporary(first_searches) as batch_df:
            table.upsert(merge_earliest_searchers(batch_df), batch_id)

    def merge_earliest_searchers(batch_df: DataFrame) -> DataFrame:
        state_df = table.lookup(batch_df.select(key).distinct()).select(
            *key, F.inline("searchers")
        )
        return (
            state_df.unionByName(batch_df)
            .groupBy(*key, "user_id")
            .agg(F.min("first_at").alias("first_at"))
            .transform(first_rows, min_users, key, ["first_at", "user_id"])
            .groupBy(key)
            .agg(
                F.collect_list(F.struct("first_at", "user_id")).alias("searchers"),
                F.when(F.count("*") == min_users, F.max("first_at")).alias(
                    "reached_at"
                ),
            )
        )

    writer = ingest.clean_searches(spark, source_dir).writeStream.foreachBatch(
        process_batch
    )
    ingest.run(spark, writer, f"{warehouse}/checkpoints/trend_alerts")
    return (
        table.read().where(F.col("reached_at").isNotNull()).select(*key, "reached_at")
    )


def stream_live_trends(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    ingest: IngestConfig = ALL_AVAILABLE,
    as_of: datetime = PERIOD_END,
    settings: TrendSettings = DEFAULT_SETTINGS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Incrementally update the trend table for the run scheduled at ``as_of``.

    After each micro-batch the table is validated and overwritten, and matches a batch run over the
    rows processed so far. Each ``as_of`` has its own state, split into ``buckets`` hash buckets.
    """
    warehouse = warehouse or new_scratch_path(spark)
    table_name = f"{settings.table_name}_live"
    run_path = f"{table_name}/{as_utc(as_of):%Y%m%dT%H%M%S}"
    state_store = PhraseStateStore(
        spark, f"{warehouse}/ledgers/{run_path}", settings, buckets
    )
    live_table = StoredTable(spark, f"{warehouse}/{table_name}", TREND_SCHEMA)
    logs = filter_logs_for_live_run(
        read_logs(spark, source_dir, ingest.scan), as_of, settings
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        is_conversion = F.col("source").isNotNull()
        batch_logs = Logs(
            events.where(~is_conversion), events.where(is_conversion), logs.excluded
        )
        state_store.merge(batch_logs, batch_id)
        trends = normalize_scores(top_k(state_store.scores(), settings.top_k))
        live_table.replace(trends, check=require_quality)

    events = logs.searches.unionByName(logs.conversions, allowMissingColumns=True)
    ingest.run(
        spark,
        events.writeStream.foreachBatch(process_batch),
        f"{warehouse}/checkpoints/{run_path}",
    )
    return live_table.read()
