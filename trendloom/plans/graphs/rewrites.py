"""The directed graph of rewrites from one query to the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import is_converted
from trendloom.operators.graphs import hops_to_targets, page_rank
from trendloom.operators.joins import skew_join
from trendloom.operators.sessions import extract_query_rewrites
from trendloom.plans.history.tables import attributed_searches, clean_searches
from trendloom.sources.scratch import checkpoint


def build_rewrite_edges(searches: DataFrame) -> DataFrame:
    """Build one edge per observed query rewrite, weighted by distinct user count."""
    rewrites = extract_query_rewrites(searches).select(
        "from_text", "to_text", "num_users"
    )
    return checkpoint(rewrites.toDF("src", "dst", "weight"))


def query_pagerank(
    spark: SparkSession, source_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute PageRank on the rewrite graph. Queries that users converge on score highest."""
    edges = build_rewrite_edges(clean_searches(spark, source_dir))
    nodes = checkpoint(
        edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    )
    seeds = nodes.withColumn("seed", F.lit(1 / max(nodes.count(), 1)))
    return (
        page_rank(edges, seeds, iterations)
        .select("node", "value")
        .toDF("text", "importance")
    )


def steps_to_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each query's shortest path length to a converting query, and the rewrite to suggest.

    The suggestion is the first hop on that path. Both are null if no path exists.
    """
    nodes = checkpoint(
        attributed_searches(spark, source_dir)
        .groupBy("text")
        .agg(F.bool_or(is_converted()).alias("converts"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Traverse numeric node IDs rather than query strings. Edges out of converting queries are
    # dropped because no shortest path uses them.
    has_converted = F.col("converts")
    source_nodes = (
        nodes.where(~has_converted).select("text", "node").toDF("from_text", "src")
    )
    edges = checkpoint(
        extract_query_rewrites(clean_searches(spark, source_dir))
        .transform(skew_join, source_nodes, ["from_text"])
        .transform(skew_join, nodes.toDF("to_text", "converts", "dst"), ["to_text"])
        .select("src", "dst", "to_text", has_converted)
    )
    targets = edges.where(has_converted).select(F.col("dst").alias("node")).distinct()
    distances = hops_to_targets(edges, targets)
    next_hops = (
        skew_join(edges, distances.toDF("dst", "hops"), ["dst"])
        .groupBy(F.col("src").alias("node"))
        .agg(F.min(F.struct("hops", "to_text")).alias("nearest"))
    )
    return nodes.join(next_hops, "node", "left").select(
        "text",
        F.when(has_converted, 0)
        .otherwise(F.col("nearest.hops") + 1)
        .cast("int")
        .alias("num_steps"),
        F.col("nearest.to_text").alias("next_text"),
    )
