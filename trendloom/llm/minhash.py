"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Deduplicate documents with the same shingle set into one *node*, so exact copies add no cost.
2. Add each node to a posting list for every (coordinate, value) of its signature. Two nodes that
   collide in t of n coordinates share one of their n - t + 1 shortest lists, their *prefix*. Longer
   lists, such as those for boilerplate, are skipped: their collisions are counted by probing the
   signatures.
3. Compare each node with the most central node in its posting lists. This clusters a group of
   near-duplicates of any size into a *star* in linear time.
4. Split posting lists that still contain multiple stars into tiles of bounded size. Count
   collisions for every cross-star pair in each tile, so step 3 does not lose any links.
5. Verify pairs with enough collisions against their full shingle sets, then compute the connected
   components of the resulting links.

Text is only shuffled for nodes that are near-duplicate candidates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm import shingles
from trendloom.llm.batches import with_kernel_columns
from trendloom.llm.bloom import BloomFilter
from trendloom.llm.columns import text_or_empty, unique_column_name
from trendloom.llm.shingles import SimilarityConfig
from trendloom.operators.graphs import connected_components
from trendloom.operators.joins import skew_join
from trendloom.sources.scratch import checkpoint, release_checkpoints, temporary

SHINGLES_PER_BLOCK = 1 << 19
# Per-node overhead added to the shingle count, so that blocks of short texts are also bounded.
_NODE_LOAD = 256
_POSTING_LIST_KEY = ["coordinate", "value"]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    is one shingle; a null or blank text has none and never matches. Each component is identified
    by its smallest id, and the rows with that id are kept. Null ids sort last. Duplicate rows are
    each reported, and columns other than ``doc_id`` and ``text`` are ignored.
    ``shingles_per_block`` bounds task memory and does not affect the result.
    """
    return _assign_duplicate_groups(docs, similarity, shingles_per_block).drop(
        "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each group's kept row unchanged, deduplicating rows with the same id and text.

    A Bloom filter of the affected rows lets the other rows bypass the shuffle.
    """
    key_col = unique_column_name(docs, "row_key")
    kept_col = unique_column_name(docs, "kept")
    duplicates = checkpoint(
        _assign_duplicate_groups(docs, similarity, SHINGLES_PER_BLOCK)
        .groupBy("row_key", "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
        .select(F.col("row_key").alias(key_col), F.col("kept").alias(kept_col))
    )
    bloom = BloomFilter.of(duplicates, F.col(key_col))
    candidates, unaffected = bloom.split(
        docs.withColumn(key_col, _row_key()), F.col(key_col)
    )
    deduped = candidates.dropDuplicates([key_col]).join(
        duplicates.where(~F.col(kept_col)), key_col, "left_anti"
    )
    return unaffected.unionByName(deduped).drop(key_col)


def _row_key() -> Column:
    """Build a key from the id and text hash to distinguish rows with duplicate or null ids."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, shingles_per_block: int
) -> DataFrame:
    texts = docs.select(
        "doc_id", _row_key().alias("row_key"), text_or_empty().alias("text")
    )
    sketches = checkpoint(
        with_kernel_columns(
            texts,
            F.col("text"),
            "n_shingles long, digest binary, signature array<long>",
            partial(shingles.sketch, similarity=similarity),
            consumed=["text"],
        )
    )
    nodes = checkpoint(
        sketches.where(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "row_key", "signature")))
        .withColumn("node", F.monotonically_increasing_id())
    )
    postings = nodes.select("node", F.posexplode("signature").alias(*_POSTING_LIST_KEY))
    with (
        temporary(
            postings.groupBy(_POSTING_LIST_KEY).count().where(F.col("count") > 1)
        ) as list_sizes,
        temporary(
            _compute_prefixes(nodes, postings, list_sizes, similarity)
        ) as prefixes,
    ):
        candidates = checkpoint(_with_texts(prefixes, texts))
    stars = checkpoint(_assign_stars(candidates, similarity))
    with temporary(
        _split_posting_lists(_with_stars(candidates, stars), shingles_per_block)
    ) as blocks:
        components = connected_components(
            _find_star_links(blocks, candidates, stars, similarity)
        )
    component_ids = _component_ids(_with_stars(nodes, stars), components)
    release_checkpoints(nodes, candidates, stars)

    component_id = F.coalesce("component_id", "doc_id")
    return skew_join(sketches, component_ids, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_key",
    )


def _compute_prefixes(
    nodes: DataFrame,
    postings: DataFrame,
    list_sizes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return nodes that share enough posting lists to be candidates, with their prefix coordinates.

    Single-node lists are the shortest, so they count toward the prefix without emitting a posting.
    """
    candidate_postings, _ = BloomFilter.of(list_sizes, F.col("value")).split(
        postings, F.col("value")
    )
    prefix_length = F.size("lists") - similarity.min_collisions + 1
    return (
        skew_join(candidate_postings, list_sizes, _POSTING_LIST_KEY)
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "coordinate"))).alias(
                "lists"
            ),
            F.sum("count").alias("centrality"),
        )
        .where(prefix_length > 0)
        .select(
            "node",
            "centrality",
            F.slice("lists.coordinate", 1, prefix_length).alias("prefix"),
        )
        .join(nodes.select("node", "row_key", "n_shingles", "signature"), "node")
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    join_key = F.col("row_key")
    candidate_texts, _ = BloomFilter.of(nodes, join_key).split(
        texts.drop("doc_id"), join_key
    )
    return nodes.join(candidate_texts.dropDuplicates(["row_key"]), "row_key")


def _prefix_postings(nodes: DataFrame, *columns: Column | str) -> DataFrame:
    value = F.col("signature")[F.col("coordinate")].alias("value")
    return nodes.withColumn("coordinate", F.explode("prefix")).select(
        "coordinate", value, *columns
    )


def _assign_stars(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each ``node`` to the most central node in its posting lists (``star``) if they match."""
    postings = _prefix_postings(candidates, "node", "centrality")
    centres = postings.groupBy(_POSTING_LIST_KEY).agg(
        F.max(F.struct("centrality", "node")).alias("centre")
    )
    assignments = (
        skew_join(postings, centres, _POSTING_LIST_KEY)
        .groupBy("node")
        .agg(F.max("centre")["node"].alias("star"))
        .where(F.col("node") != F.col("star"))
    )
    contents = candidates.select("node", "signature", "text")
    pairs = skew_join(
        assignments.join(contents, "node"),
        contents.toDF("star", "star_signature", "star_text"),
        ["star"],
    )
    collisions = F.zip_with("signature", "star_signature", lambda a, b: a == b)
    candidate_pairs = pairs.where(
        F.size(F.array_remove(collisions, False)) >= similarity.min_collisions
    )
    checked_pairs = with_kernel_columns(
        candidate_pairs.select("node", "star", "text", "star_text"),
        F.struct("text", "star_text"),
        "is_linked boolean",
        partial(shingles.confirm_pairs, similarity=similarity),
        consumed=["text", "star_text"],
    )
    return checked_pairs.where("is_linked").select("node", "star")


def _with_stars(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    """Add each node's ``star``, defaulting to the node itself if it is unassigned."""
    return nodes.join(stars, "node", "left").withColumn(
        "star", F.coalesce("star", "node")
    )


def _find_star_links(
    blocks: DataFrame,
    candidates: DataFrame,
    stars: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges that connect all stars whose members are near-duplicates of each other."""
    candidate_pairs = _build_tiles(blocks).mapInArrow(
        lambda tiles: shingles.count_collisions(tiles, similarity),
        "tile long, node long, star long, partners array<long>",
    )
    verified_edges = (
        skew_join(candidate_pairs, candidates.select("node", "text"), ["node"])
        .groupBy("tile")
        .applyInArrow(
            lambda tile: shingles.verify_tile(tile, similarity), "src long, dst long"
        )
    )
    # The centre of one star may itself be a member of another.
    centres = stars.select(F.col("star").alias("node")).distinct()
    return verified_edges.union(stars.join(centres, "node"))


def _split_posting_lists(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Split posting lists that contain multiple stars into blocks of bounded size.

    In a long list, the largest star gets dedicated blocks that are never compared with each other.
    The tile count is therefore linear rather than quadratic in the size of that star.
    """
    load = (F.col("n_shingles") + _NODE_LOAD).alias("load")
    postings = _prefix_postings(members, "node", "star", load)
    total_load = F.sum("load")
    max_load = F.max("load")
    main_blocks = F.when(
        total_load > shingles_per_block, F.ceil(max_load / shingles_per_block)
    )
    block_counts = (
        postings.groupBy(*_POSTING_LIST_KEY, "star")
        .agg(total_load.alias("load"))
        .groupBy(_POSTING_LIST_KEY)
        .agg(
            F.max(F.struct("load", "star"))["star"].alias("main_star"),
            F.ceil((total_load - max_load) / shingles_per_block).alias("mixed_blocks"),
            main_blocks.otherwise(0).alias("main_blocks"),
        )
        .where(F.col("mixed_blocks") > 0)
    )
    n_mixed = F.col("mixed_blocks")
    n_main = F.col("main_blocks")
    node_hash = F.xxhash64("node")
    in_main_block = (F.col("star") == F.col("main_star")) & (n_main > 0)
    block = F.when(in_main_block, n_mixed + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_mixed)
    )
    member = F.struct("node", "star", "n_shingles", "signature", "prefix")
    return (
        skew_join(postings, block_counts, _POSTING_LIST_KEY)
        .join(members.select("node", "n_shingles", "signature", "prefix"), "node")
        .groupBy(*_POSTING_LIST_KEY, n_mixed, n_main, block.alias("block"))
        .agg(F.collect_list(member).alias("members"))
    )


def _build_tiles(blocks: DataFrame) -> DataFrame:
    """Build block pairs that cover every cross-star pair of nodes in each posting list."""
    n_mixed = F.col("mixed_blocks")
    n_main = F.col("main_blocks")
    left_blocks = blocks.where(F.col("block") < n_mixed).select(
        *_POSTING_LIST_KEY,
        F.col("block").alias("left_block"),
        F.col("members").alias("left_members"),
        F.explode(F.sequence("block", n_mixed + n_main - 1)).alias("block"),
    )
    return left_blocks.join(blocks.hint("merge"), [*_POSTING_LIST_KEY, "block"]).select(
        F.xxhash64(*_POSTING_LIST_KEY, "left_block", "block").alias("tile"),
        "coordinate",
        (F.col("left_block") == F.col("block")).alias("is_diagonal"),
        "left_members",
        "members",
    )


def _component_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` to the smallest ``doc_id`` in its connected component."""
    node_components = checkpoint(
        skew_join(
            members, components.toDF("star", "component"), ["star"], "left"
        ).select("digest", "doc_id", F.coalesce("component", "star").alias("component"))
    )
    min_ids = node_components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(node_components, min_ids, ["component"]).select(
        "digest", "component_id"
    )
