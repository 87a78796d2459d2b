"""Iterative graph algorithms built from joins and aggregations on ``links`` (``src`` to ``dst``).

No step collects a node's neighbours in one place, so high-degree nodes are safe. Each iteration
is checkpointed and releases the previous checkpoint, so executor loss costs at most one iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.operators.joins import skew_join
from trendloom.sources.scratch import (
    replace_checkpoint,
    checkpoint,
    release_checkpoints,
)

ENDPOINT_COLUMNS = ("src", "dst")
LINKS_PER_SHARD = 100_000


def with_reverse_links(links: DataFrame) -> DataFrame:
    """Return every link in both directions."""
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return links.select(F.inline(both_directions), *links.drop("src", "dst").columns)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by one of its member nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
    neighbour with the lowest hash. The graph shrinks by a constant factor per iteration, even for
    long chains.
    """
    contractions = []
    links = checkpoint(links.select("src", "dst"))
    for seed in count():
        priorities = (
            F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("leader"))
            for endpoint in ENDPOINT_COLUMNS
        )
        leaders = checkpoint(
            with_reverse_links(links)
            .groupBy(F.col("src").alias("node"))
            .agg(F.min(F.least(*priorities))["leader"].alias("leader"))
        )
        contractions.append(leaders)
        links = replace_checkpoint(links, contract(links, leaders).distinct())
        if links.isEmpty():
            break
    release_checkpoints(links)

    components = contractions.pop().toDF("node", "component")
    for leaders in reversed(contractions):
        merged = skew_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = merged.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def contract(links: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Map both endpoints to their group using (node, group) rows, and drop self-loops."""
    for endpoint in ENDPOINT_COLUMNS:
        links = skew_join(links, node_groups.toDF(endpoint, "group"), [endpoint])
        links = links.drop(endpoint).withColumnRenamed("group", endpoint)
    return links.where(F.col("src") != F.col("dst"))


def page_rank(
    links: DataFrame,
    seeds: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
    side: Column | None = None,
) -> DataFrame:
    """Add each node's ``value`` after a fixed number of PageRank iterations over weighted links.

    ``seeds`` is the personalisation vector: a ``seed`` weight for every ``node``, summing to 1.
    It is used for the initial values, for restarts, and to redistribute mass from dangling nodes.

    Links are partitioned once and cached, so each iteration shuffles only node values. The links
    of a high-degree node are split into shards, and its value is replicated to each shard.

    ``side`` applies to bipartite graphs in which every node has links. It is a predicate on
    ``seeds`` that selects the side to return. Each side's values depend only on the other side's
    previous iteration, so shuffling half of the values gives the same result.
    """
    outgoing = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        F.ceil(F.count("*") / links_per_shard).alias("shards"),
    )
    nodes = checkpoint(
        seeds.withColumn("is_wanted", F.lit(True) if side is None else side)
        .join(outgoing, "node", "left")
        .fillna({"shards": 1})
        .withColumn("id", F.monotonically_increasing_id())
    )
    transitions = _sharded_transitions(links, nodes).persist()

    # A node's value is its damped inflow plus its seed-weighted share of the restart mass.
    inflows = nodes.select("id", "shards", F.lit(0.0).alias("inflow"))
    value = F.col("seed")
    all_shards = F.sequence(F.lit(0), F.col("shards") - 1)
    try:
        for remaining in reversed(range(iterations)):
            is_active_source = F.col("is_wanted") == (
                side is None or remaining % 2 == 1
            )
            replicated_inflows = inflows.withColumn("shard", F.explode(all_shards))
            inflows = replace_checkpoint(
                inflows,
                transitions.where(is_active_source)
                .join(replicated_inflows, ["id", "shard"], "left")
                .groupBy(F.col("to_id").alias("id"), F.col("to_shards").alias("shards"))
                .agg(F.sum(value * F.col("share")).alias("inflow")),
            )
            total_inflow = inflows.agg(F.coalesce(F.sum("inflow"), F.lit(0.0))).scalar()
            restart_mass = 1 - damping * (total_inflow if side is None else 1)
            value = damping * F.coalesce("inflow", F.lit(0.0)) + restart_mass * F.col(
                "seed"
            )
    finally:
        transitions.unpersist()
    output_nodes = nodes.where("is_wanted").join(inflows, "id", "left")
    return output_nodes.select(*seeds.columns, value.alias("value"))


def _sharded_transitions(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each link's transition probability (``share``), partitioned by source and shard."""
    src_nodes = nodes.select(
        F.col("node").alias("src"), "id", "seed", "out_weight", "shards", "is_wanted"
    )
    dst_nodes = nodes.select("node", "id", "shards").toDF("dst", "to_id", "to_shards")
    return (
        links.transform(skew_join, src_nodes, ["src"])
        .transform(skew_join, dst_nodes, ["dst"])
        .withColumn("shard", F.pmod(F.xxhash64("to_id"), "shards"))
        .withColumn("share", F.col("weight") / F.col("out_weight"))
        .select("id", "shard", "seed", "share", "to_id", "to_shards", "is_wanted")
        .repartition("id", "shard")
        .sortWithinPartitions("id", "shard")
    )


def hops_to_targets(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``node`` that can reach one of the distinct targets.

    Distances propagate backwards from the targets until they converge. After each iteration, links
    bypass nodes with out-degree 1, so an unbranched chain takes only O(log n) iterations.
    """
    distances = checkpoint(targets.select("node", F.lit(0).cast("long").alias("hops")))
    links = links.select(*ENDPOINT_COLUMNS, F.lit(1).cast("long").alias("length"))
    num_links = links.count()
    unsettled, relaxed = links, distances
    for iteration in count():
        # Distances up to the number of completed iterations are final, so drop those nodes' links.
        settled = distances.where(F.col("hops") <= iteration).toDF("src", "hops")
        unsettled = replace_checkpoint(
            unsettled, skew_join(links, settled, ["src"], "left_anti")
        )
        candidates = skew_join(
            unsettled, distances.toDF("dst", "hops"), ["dst"]
        ).select(
            F.col("src").alias("node"), (F.col("hops") + F.col("length")).alias("offer")
        )
        current_hops = F.min("hops")
        min_hops = F.least(F.min("hops"), F.min("offer"))
        relaxed = replace_checkpoint(
            relaxed,
            distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                min_hops.alias("hops"),
                F.equal_null(current_hops, min_hops).alias("is_unchanged"),
            ),
        )
        distances = relaxed.select("node", "hops")
        if relaxed.where(~F.col("is_unchanged")).isEmpty():
            break
        # Link lengths in a closed cycle would double forever. No shortest path exceeds num_links.
        links = _bypass_single_exit_nodes(unsettled).where(F.col("length") <= num_links)
    release_checkpoints(unsettled)
    return distances


def _bypass_single_exit_nodes(links: DataFrame) -> DataFrame:
    """Redirect links that end at a node with out-degree 1 to its successor, summing the lengths."""
    single_exit_nodes = (
        links.groupBy(F.col("src").alias("via"))
        .agg(
            F.count("*").alias("exits"),
            F.min("dst").alias("exit"),
            F.min("length").alias("more"),
        )
        .where(F.col("exits") == 1)
    )
    return skew_join(
        links.withColumnRenamed("dst", "via"), single_exit_nodes, ["via"], "left"
    ).select(
        "src",
        F.coalesce("exit", "via").alias("dst"),
        (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
    )
