"""Exact top-k vector search, pruned by segment statistics (Hwang, Han and Ahn, 2012).

When two vectors are split into the same segments, their squared distance over a segment of n
components is at least n * ((difference of means)^2 + (difference of standard deviations)^2). The
statistics preserve vector norms, so the same sum gives an upper bound on the inner product. Finer
segments give tighter bounds, and only pairs that pass every pruning level are scored exactly.
"""

import math
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

Metric = Literal["inner_product", "euclidean"]

# Components per segment, coarse to fine. Each length divides the previous, so bounds only tighten.
SEGMENT_LENGTHS = (64, 16, 4, 2)
_CANDIDATES_PER_STEP = 256
_COMPONENTS_PER_STEP = 1 << 20
_ROUNDING_MARGIN = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    metric: Metric = "inner_product",
    queries_per_block: int = 2_048,
    candidates_per_block: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    score is the inner product or the negated squared distance, computed in 64-bit integers if all
    vectors have an integer type. Ties are broken by the smaller id, and candidates with the
    query's own id are excluded.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Only vectors of
    equal length are compared. Duplicate candidates are ranked separately, and query rows with the
    same id share one ranking. Each task holds one query block and one candidate block, and nothing
    is broadcast.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive and the metric 'inner_product' or 'euclidean'"
        )
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    num_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    num_candidate_blocks = max(1, math.ceil(candidates.count() / candidates_per_block))

    def group_by_tile(vectors: DataFrame, row: Column, column: Column):
        tiled = (
            _filter_valid_vectors(vectors, numeric_type)
            .withColumn("row", row)
            .withColumn("column", column)
        )
        return tiled.withColumn("length", F.size("embedding")).groupBy(
            "row", "column", "length"
        )

    tile_results = (
        group_by_tile(
            queries,
            _assign_block(num_query_blocks),
            _replicate_to_all_blocks(num_candidate_blocks),
        )
        .cogroup(
            group_by_tile(
                candidates,
                _replicate_to_all_blocks(num_query_blocks),
                _assign_block(num_candidate_blocks),
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k, metric),
            f"query_id long, vec_id long, score {numeric_type}",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def _filter_valid_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding"))
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_blocks)).cast("int")


def _replicate_to_all_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each vector's segment means and standard deviations, scaled by sqrt(segment length)."""
    starts = np.arange(0, vectors.shape[1], segment_length)
    lengths = np.diff(starts, append=vectors.shape[1])
    sum_segments = partial(np.add.reduceat, indices=starts, axis=1, dtype=float)
    means = sum_segments(vectors) / lengths
    residuals = vectors - np.repeat(means, lengths, axis=1)
    return np.hstack([means * np.sqrt(lengths), np.sqrt(sum_segments(residuals**2))])


class _VectorBlock:
    """Vectors and their segment statistics. A score is ``scale * inner product`` minus both offsets."""

    def __init__(self, table: pa.Table, metric: Metric):
        self.ids = table["vec_id"].to_numpy()
        components = table["embedding"].combine_chunks().flatten().to_numpy()
        self.vectors = components.reshape(len(table), len(components) // len(table))
        self.levels = [
            segment_statistics(self.vectors, length) for length in SEGMENT_LENGTHS
        ]
        squared_norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.scale, self.offsets = (
            (2, squared_norms) if metric == "euclidean" else (1, 0 * squared_norms)
        )
        # Subtract a small margin so rounding error cannot push a bound below the true score.
        self.safe_offsets = self.offsets - _ROUNDING_MARGIN * (self.levels[0] ** 2).sum(
            axis=1
        )


def _search_tile(left: pa.Table, right: pa.Table, k: int, metric: Metric) -> pa.Table:
    """Find each query's top ``k`` in a tile, pruning with its current k-th best score."""
    column_names = ["query_id", "vec_id", "score"]
    empty_ids = pa.array([], pa.int64())
    empty_scores = pa.array([], left["embedding"].type.value_type)
    if not len(left) or not len(right):
        return pa.table([empty_ids, empty_ids, empty_scores], column_names)
    queries = _VectorBlock(left, metric)
    candidates = _VectorBlock(right, metric)
    thresholds = np.full(len(left), -np.inf)
    top_k = [column.to_numpy() for column in (empty_ids, empty_ids, empty_scores)]
    for batch_start in range(0, len(right), _CANDIDATES_PER_STEP):
        batch_indices = np.arange(
            batch_start, min(batch_start + _CANDIDATES_PER_STEP, len(right))
        )
        rows, columns = _prune_candidates(
            queries, candidates, batch_indices, thresholds
        )
        scores = _exact_scores(queries, candidates, rows, columns)
        ids = candidates.ids[columns]
        keep_mask = (scores >= thresholds[rows]) & (ids != queries.ids[rows])
        rows, ids, scores = (
            np.append(a, b[keep_mask]) for a, b in zip(top_k, (rows, ids, scores))
        )
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(rows[order], rows[order])
        top_k = [values[order[ranks <= k]] for values in (rows, ids, scores)]
        thresholds[rows[order[ranks == k]]] = scores[order[ranks == k]]
    return pa.table([queries.ids[top_k[0]], *top_k[1:]], column_names)


def _prune_candidates(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-candidate pairs whose upper bound meets the query's threshold.

    Vectors with no remaining pairs are skipped at finer levels.
    """
    rows = np.arange(len(thresholds))
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        upper_bounds = queries.scale * query_stats[rows] @ candidate_stats[columns].T
        upper_bounds -= candidates.safe_offsets[columns]
        pair_mask = (
            upper_bounds >= (thresholds[rows] + queries.safe_offsets[rows])[:, None]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
    row_indices, column_indices = np.nonzero(pair_mask[row_mask][:, column_mask])
    return rows[row_indices], columns[column_indices]


def _exact_scores(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    num_batches = 1 + len(rows) * queries.vectors.shape[1] // _COMPONENTS_PER_STEP
    inner_products = [
        np.einsum(
            "ij,ij->i", queries.vectors[row_batch], candidates.vectors[column_batch]
        )
        for row_batch, column_batch in zip(
            np.array_split(rows, num_batches), np.array_split(columns, num_batches)
        )
    ]
    offsets = queries.offsets[rows] + candidates.offsets[columns]
    return queries.scale * np.concatenate(inner_products) - offsets
