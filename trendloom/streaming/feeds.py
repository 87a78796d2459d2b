"""Helpers for reading the logs as streams and running streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trendloom.operators.searches import clean
from trendloom.sources.logs import read_exclusions, read_searches, scan_source

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class IngestConfig:
    """Log ingestion settings for a streaming job.

    Attributes:
        files_per_batch: Maximum number of files read from each log per micro-batch, so that a
            backlog is processed in batches of bounded size.
        poll_interval: Trigger interval for a long-running job, such as ``"1 minute"``. If unset,
            the job stops after processing the files that were available when it started.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None

    def scan(self, spark: SparkSession, location: str, name: str) -> DataFrame:
        """Read a log as a stream, with the same declared schema and validation as a batch read."""
        schema = scan_source(spark, location, name).schema
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # Use a glob so that the file source accepts a single file as well as a directory.
        return reader.parquet(f"{location}/{{{name}.parquet}}")

    def clean_searches(self, spark: SparkSession, location: str) -> DataFrame:
        """Read both search logs as one cleaned stream, filtered by the static exclusion list."""
        return clean(
            read_searches(spark, location, self.scan), read_exclusions(spark, location)
        )

    def run(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
    ) -> None:
        """Start a streaming query, resuming from its checkpoint, and await termination."""
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)

        # Prefer RocksDB, as Spark's default state store keeps all state on the heap. A query copies
        # the session config when it starts, so the original config can be restored afterwards.
        configured_provider = spark.conf.get(STATE_STORE_SETTING, None)
        spark.conf.set(STATE_STORE_SETTING, configured_provider or ROCKSDB_STORE)
        try:
            query = writer.option("checkpointLocation", checkpoint_path).start()
        finally:
            if configured_provider is None:
                spark.conf.unset(STATE_STORE_SETTING)
        try:
            query.awaitTermination()
        finally:
            query.stop()


ALL_AVAILABLE = IngestConfig()
