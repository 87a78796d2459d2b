"""Undirected co-occurrence graph of adjacent tokens in search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.text import first_words, last_words
from trendloom.operators.communities import louvain
from trendloom.operators.graphs import with_reverse_links
from trendloom.operators.joins import skew_join
from trendloom.operators.phrases import occurrence_counts
from trendloom.plans.history.tables import clean_searches
from trendloom.sources.scratch import checkpoint


def token_communities(
    spark: SparkSession, source_dir: str, max_sweeps: int = 12
) -> DataFrame:
    """Cluster co-occurring tokens using Louvain community detection.

    Each community is labelled with its lexicographically smallest token. ``strength`` is a token's
    weighted degree: how often it appears next to a different token.
    """
    token_pairs = occurrence_counts(clean_searches(spark, source_dir)).select(
        first_words("ngram").alias("src"),
        last_words("ngram").alias("dst"),
        "num_occurrences",
    )
    edges = checkpoint(
        with_reverse_links(token_pairs.where(F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.sum("num_occurrences").alias("weight"))
    )
    tokens = checkpoint(louvain(edges, max_sweeps=max_sweeps))
    labels = tokens.groupBy("community").agg(F.min("node").alias("name"))
    labelled_tokens = skew_join(tokens, labels, ["community"]).select(
        "node", "name", "strength"
    )
    return labelled_tokens.toDF("token", "community", "strength")
