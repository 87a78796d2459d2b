"""Search sessions and in-session query reformulations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import is_converted
from trendloom.functions.text import clean_tokens
from trendloom.operators.sessions import (
    assign_sessions,
    extract_query_rewrites,
    session_time_bucket,
    interval_bounds,
)
from trendloom.plans.history.tables import attributed_searches, clean_searches
from trendloom.sources.scratch import checkpoint


def search_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per user session, splitting on inactivity gaps longer than 30 minutes."""
    query_stats = checkpoint(
        attributed_searches(spark, source_dir)
        .groupBy("user_id", session_time_bucket(), "text")
        .agg(
            *interval_bounds(),
            F.count("*").alias("rows"),
            F.count_if(is_converted()).alias("won")
        )
    )
    return (
        assign_sessions(query_stats)
        .withColumnRenamed("started_at", "typed_at")
        .groupBy("user_id", F.col("session_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("rows").alias("num_searches"),
            F.sum("won").alias("num_converted"),
            F.count_distinct("text").alias("num_texts"),
            F.min_by("text", F.struct("typed_at", "text")).alias("first_text"),
        )
    )


def query_reformulations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each query rewrite by the token overlap between the original and new query."""
    from_tokens = F.col("before")
    to_tokens = F.col("after")
    num_shared = F.size(F.array_intersect(from_tokens, to_tokens))
    rewrite_type = (
        F.when(num_shared == 0, "unrelated")
        .when(
            (num_shared == F.size(from_tokens)) & (num_shared == F.size(to_tokens)),
            "same",
        )
        .when(num_shared == F.size(from_tokens), "narrowed")
        .when(num_shared == F.size(to_tokens), "broadened")
        .otherwise("swapped")
    )
    return (
        extract_query_rewrites(clean_searches(spark, source_dir))
        .withColumn("before", F.array_distinct(clean_tokens("from_text")))
        .withColumn("after", F.array_distinct(clean_tokens("to_text")))
        .select(
            "from_text", "to_text", rewrite_type.alias("kind"), "num_steps", "num_users"
        )
    )
