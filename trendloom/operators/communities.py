"""Community detection by the Louvain method (Blondel et al., 2008), with parallel moves."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.graphs import contract
from trendloom.operators.joins import skew_join
from trendloom.sources.scratch import (
    replace_checkpoint,
    checkpoint,
    release_checkpoints,
)

# Move only some nodes per sweep, or neighbours would keep swapping communities.
MOVING_PERCENT = 65

logger = logging.getLogger(__name__)


def louvain(
    edges: DataFrame, min_gain: float = 0.01, max_sweeps: int = 12
) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community``, greedily maximizing modularity.

    ``edges`` has ``src``, ``dst`` and ``weight``, in both directions and without self-loops. Each
    level moves nodes between neighbouring communities, then contracts the communities into the
    nodes of a smaller graph. Stops when a level improves modularity by less than ``min_gain``.
    """
    nodes = checkpoint(
        edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength"))
    )
    (total_weight,) = nodes.agg(F.sum("strength").cast("double")).first()
    members = nodes.withColumn("community", F.col("node"))
    edges = edges.select("src", "dst", "weight")
    gain = min_gain if total_weight else 0
    while gain >= min_gain:
        assignments, gain = _move_nodes(
            edges, nodes, total_weight, min_gain, max_sweeps
        )
        mapping = assignments.select("node", "community")
        members = skew_join(
            members, mapping.toDF("community", "merged"), ["community"]
        ).select("node", "strength", F.col("merged").alias("community"))
        nodes = assignments.groupBy(F.col("community").alias("node")).agg(
            F.sum("strength").alias("strength")
        )
        contracted = (
            contract(edges, mapping)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )
        edges = replace_checkpoint(edges, contracted)
    release_checkpoints(edges)
    return members


def _move_nodes(
    edges: DataFrame,
    nodes: DataFrame,
    total_weight: float,
    min_gain: float,
    max_sweeps: int,
) -> tuple[DataFrame, float]:
    """Move nodes from singleton communities; return the best assignment and its modularity gain."""
    assignments = nodes.withColumn("community", F.col("node"))
    attempts = []
    for sweep in range(max_sweeps):
        scored = checkpoint(_best_communities(edges, assignments, total_weight))
        # Modularity up to a constant, and the potential gain if all moves were independent.
        modularity, potential_gain = scored.agg(
            F.sum("own_fit") / total_weight,
            2 * F.sum(F.col("best.fit") - F.col("own_fit")) / total_weight,
        ).first()
        attempts.append((modularity, scored))
        if potential_gain < min_gain:
            break
        should_move = (
            F.pmod(F.xxhash64("node", F.lit(sweep)), F.lit(100)) < MOVING_PERCENT
        )
        destination = F.when(should_move, F.col("best.option")).otherwise(
            F.col("community")
        )
        assignments = scored.select("node", "strength", destination.alias("community"))
    else:
        logger.warning("nodes were still moving after max_sweeps=%d", max_sweeps)
    best_modularity, best = max(attempts, key=lambda attempt: attempt[0])
    release_checkpoints(*(scored for _, scored in attempts if scored is not best))
    return best, best_modularity - attempts[0][0]


def _best_communities(
    edges: DataFrame, assignments: DataFrame, total_weight: float
) -> DataFrame:
    """Score each node's current community (``own_fit``) and find its ``best`` candidate community.

    The score is the node's edge weight into a community minus the weight expected at random.
    """
    neighbours = assignments.select("node", "community").toDF("dst", "option")
    current = assignments.select(
        "node", F.col("community").alias("option"), F.lit(0).alias("weight")
    )
    sizes = assignments.groupBy(F.col("community").alias("option")).agg(
        F.sum("strength").alias("size")
    )

    is_own = F.col("option") == F.col("community")
    other_strength = F.col("size") - F.when(is_own, F.col("strength")).otherwise(0)
    score = F.col("weight") - F.col("strength") * (other_strength / total_weight)
    return (
        skew_join(edges, neighbours, ["dst"])
        .select(F.col("src").alias("node"), "option", "weight")
        .unionByName(current)
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
        .transform(skew_join, assignments, ["node"])
        .transform(skew_join, sizes, ["option"])
        .groupBy("node", "strength", "community")
        .agg(
            F.max(F.when(is_own, score)).alias("own_fit"),
            F.max(F.struct(score.alias("fit"), is_own.alias("is_own"), "option")).alias(
                "best"
            ),
        )
    )
