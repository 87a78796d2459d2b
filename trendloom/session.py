"""Spark session configuration for trendloom jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default INT96, this encoding supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # AQE chooses broadcast joins from runtime statistics and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting searches when all build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterations and micro-batches repeat the same plans; these settings keep compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Upload a state changelog for each micro-batch instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment."""
    options = {**SESSION_CONFIG, **(config or {})}
    return SparkSession.builder.appName("trendloom").config(map=options).getOrCreate()
