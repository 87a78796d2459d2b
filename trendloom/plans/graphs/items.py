"""Bipartite graphs linking search text to the items that users converted on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import has_conversions, is_converted
from trendloom.operators.attribution import collapse_searches
from trendloom.operators.graphs import (
    with_reverse_links,
    connected_components,
    page_rank,
)
from trendloom.operators.joins import skew_join
from trendloom.operators.phrases import explode_ngrams
from trendloom.operators.searches import SEARCH_KEY_COLUMNS, search_identity
from trendloom.operators.trends import build_attributed_searches, get_top_bigrams
from trendloom.plans.history.tables import attributed_searches
from trendloom.settings import DEFAULT_SETTINGS
from trendloom.sources.logs import read_logs
from trendloom.sources.scratch import checkpoint, release_checkpoints

# Node IDs are a one-letter type prefix plus the name, so a text never collides with an item ID.
WORDING, ITEM = "w", "i"


def build_text_item_edges(converted: DataFrame, text_col: str) -> DataFrame:
    """Build edges from the values of ``text_col`` to items, weighted by distinct user count."""
    endpoints = _node_id(WORDING, text_col).alias("src"), _node_id(
        ITEM, "item_id"
    ).alias("dst")
    return converted.groupBy(*endpoints).agg(
        F.count_distinct("user_id").alias("weight")
    )


def query_clusters(
    spark: SparkSession, source_dir: str, min_users: int = 2
) -> DataFrame:
    """Cluster queries by the connected components of the query-item graph.

    A query and an item share an edge if at least ``min_users`` users converted on the item from
    that query. Each cluster's ``family`` label is its lexicographically smallest query.
    """
    converted = attributed_searches(spark, source_dir).where(is_converted())
    edges = build_text_item_edges(converted, "text").where(F.col("weight") >= min_users)
    nodes = checkpoint(
        connected_components(edges).withColumn("text", _node_name_for_kind(WORDING))
    )
    clusters = nodes.groupBy("component").agg(
        F.min("text").alias("family"),
        F.count("text").alias("num_texts"),
        F.count(_node_name_for_kind(ITEM)).alias("num_items"),
    )
    query_nodes = nodes.where(F.col("text").isNotNull())
    return skew_join(query_nodes, clusters, ["component"]).drop("component", "node")


def item_trend_pagerank(
    spark: SparkSession,
    source_dir: str,
    num_trends: int = DEFAULT_SETTINGS.top_k,
    iterations: int = 20,
) -> DataFrame:
    """Rank items by personalised PageRank on the bigram-item graph, seeded with the top bigrams.

    An item found only through other bigrams still gets a score (``heat``), as long as those lead
    to the same items as a trending bigram.
    """
    attributed = checkpoint(
        _select_scoring_inputs(build_attributed_searches(read_logs(spark, source_dir)))
    )
    converted = explode_ngrams(attributed.where(is_converted()))
    edges = with_reverse_links(checkpoint(build_text_item_edges(converted, "ngram")))
    # Identities without conversions add no score, and a score of 0 has no seed weight at any rank.
    identities = collapse_searches(search_identity(attributed)).where(has_conversions())
    trends = get_top_bigrams(identities, num_trends).select(
        _node_id(WORDING, "ngram").alias("node"), "engagement_score"
    )
    nodes = checkpoint(
        edges.groupBy(F.col("src").alias("node"))
        .agg(F.count("*").alias("num_phrases"))
        .join(trends, "node", "left")
        .fillna({"engagement_score": 0.0})
    )
    release_checkpoints(attributed)
    (total_score,) = nodes.agg(F.sum("engagement_score")).first()
    seeds = nodes.withColumn("seed", F.col("engagement_score") / (total_score or 1.0))
    return (
        page_rank(edges, seeds, iterations, side=F.col("node").startswith(ITEM))
        .select(
            _node_name_for_kind(ITEM).alias("item_id"),
            F.col("value").alias("heat"),
            "num_phrases",
        )
        .where(F.col("item_id").isNotNull())
    )


def _select_scoring_inputs(attributed: DataFrame) -> DataFrame:
    """Keep only the rows and columns that can affect an edge or a score.

    An unconverted search matters only if it marks its identity as image-area, or has extra pipes
    that could change the identity's user or text through a ``search_id`` collision. Conversion
    timestamps are reduced to flags, since only their presence matters.
    """
    has_extra_pipes = F.concat_ws("", *SEARCH_KEY_COLUMNS).contains("|")
    return attributed.where(
        is_converted() | F.col("is_image_area") | has_extra_pipes
    ).select(
        *SEARCH_KEY_COLUMNS,
        "is_image_area",
        F.when(is_converted(), F.col("item_id")).alias("item_id"),
        *(
            F.when(F.col(name).isNotNull(), True).alias(name)
            for name in ("clicked_at", "saved_at")
        ),
    )


def _node_id(kind: str, name_col: str) -> Column:
    return F.concat(F.lit(kind), name_col)


def _node_name_for_kind(kind: str) -> Column:
    """Return ``node`` without its type prefix if the prefix is ``kind``, otherwise null."""
    return F.when(F.col("node").startswith(kind), F.substr("node", F.lit(2)))
