"""Exactly-once append streams for cleaned searches, conversions and search-conversion pairs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.attribution import USER_ITEM_KEY, filter_attributable
from trendloom.operators.pairing import PairStateStore
from trendloom.operators.searches import drop_undated
from trendloom.period import HOUR
from trendloom.sources.logs import read_conversions
from trendloom.sources.schemas import SEARCH_COLUMNS
from trendloom.sources.scratch import new_scratch_path
from trendloom.streaming.feeds import ALL_AVAILABLE, IngestConfig


def stream_clean_searches(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    ingest: IngestConfig = ALL_AVAILABLE,
) -> DataFrame:
    """Union, filter and normalise both search logs into a stored table."""
    searches = ingest.clean_searches(spark, source_dir).select(
        *SEARCH_COLUMNS, "arrived_at"
    )
    return _append_stream(searches, warehouse, "clean_searches", ingest)


def stream_distinct_conversions(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    ingest: IngestConfig = ALL_AVAILABLE,
) -> DataFrame:
    """Deduplicate and store timestamped click-outs and saves, however late duplicates arrive."""
    conversions = drop_undated(read_conversions(spark, source_dir, ingest.scan))
    events = conversions.select("source", *USER_ITEM_KEY, "created_at").dropDuplicates()
    return _append_stream(events, warehouse, "distinct_conversions", ingest)


def stream_search_conversions(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    ingest: IngestConfig = ALL_AVAILABLE,
    max_delay: timedelta = HOUR,
    salts: int = 4,
) -> DataFrame:
    """Join each search to the user's conversions on its item that follow within ``max_delay``.

    Either side may arrive arbitrarily late, so both are retained indefinitely. State is kept in
    compressed tables, because stream-stream join state would be many times the size of the logs.
    """
    warehouse = warehouse or new_scratch_path(spark)
    state_store = PairStateStore(
        spark, f"{warehouse}/search_conversion_pairs", max_delay, salts
    )
    searches = (
        ingest.clean_searches(spark, source_dir)
        .where(F.col("item_id").isNotNull())
        .select("search_id", *USER_ITEM_KEY, F.col("created_at").alias("searched_at"))
    )
    conversions = filter_attributable(
        read_conversions(spark, source_dir, ingest.scan)
    ).select("source", *USER_ITEM_KEY, F.col("created_at").alias("converted_at"))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        is_search = F.col("source").isNull()
        state_store.merge(
            events.where(is_search).select(searches.columns),
            events.where(~is_search).select(conversions.columns),
            batch_id,
        )

    writer = searches.unionByName(conversions, allowMissingColumns=True).writeStream
    ingest.run(
        spark,
        writer.foreachBatch(process_batch),
        f"{warehouse}/checkpoints/search_conversion_pairs",
    )
    return state_store.pairs()


def _append_stream(
    df: DataFrame, warehouse: str | None, name: str, ingest: IngestConfig
) -> DataFrame:
    """Append a stream to a table via the file sink, whose metadata log hides partial batches."""
    spark = df.sparkSession
    warehouse = warehouse or new_scratch_path(spark)
    writer = df.writeStream.format("parquet").option("path", f"{warehouse}/{name}")
    ingest.run(spark, writer, f"{warehouse}/checkpoints/{name}")
    return spark.read.schema(df.schema).parquet(f"{warehouse}/{name}")
