"""Exact k-nearest-neighbour search by cosine similarity for any number of vectors.

Vectors are checkpointed once, in blocks. Each task holds some query blocks in memory, streams all
candidate blocks from storage, and keeps a running top K per vector. Comparisons and reads are
quadratic in the number of vectors; shuffle and write volumes are linear.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.sources.scratch import checkpoint

_NEIGHBOUR_SCHEMA = (
    "token string, neighbour_rank int, neighbour string, similarity double"
)
_QUERIES_PER_STEP = 128
# Round so that equal vectors tie: a dot product's floating-point error varies by matrix position.
_DECIMALS = 12


def cosine_neighbours(tokens: DataFrame, k: int, block_size: int = 4_096) -> DataFrame:
    """Find each ``token``'s ``k`` nearest neighbours by cosine similarity of ``vector``.

    Ties are broken by neighbour name, and zero vectors are excluded. ``block_size`` sets how many
    vectors are packed into one row and does not affect the result. ``tokens`` is read twice, so
    checkpoint it if it is expensive to compute.
    """

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top_k_by_block: dict[int, _TopKNeighbours] = {}
        for batch in batches:
            for pair in batch.itertuples():
                if pair.block not in top_k_by_block:
                    top_k_by_block[pair.block] = _TopKNeighbours(
                        pair.tokens, pair.directions, k
                    )
                top_k_by_block[pair.block].meet(
                    pair.rivals, pair.rival_directions, pair.is_same
                )
        yield from (top_k.ranked() for top_k in top_k_by_block.values())

    is_nonzero = F.exists("vector", lambda coordinate: coordinate != 0)
    vectors = tokens.where(is_nonzero).select("token", "vector")
    num_blocks = max(1, math.ceil(tokens.count() / block_size))
    blocks = checkpoint(
        vectors.withColumn("block", F.pmod(F.hash("token"), F.lit(num_blocks)))
        # Keep files small, since a reader loads the rows of a file together.
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInPandas(
            _serialize_block, "block int, tokens array<string>, directions binary"
        )
    )
    # As a single partition on the left of the cross join, candidates stream through every task.
    candidates = blocks.toDF("rival_block", "rivals", "rival_directions").coalesce(1)
    return (
        candidates.crossJoin(blocks.hint("shuffle_replicate_nl"))
        .withColumn("is_same", F.col("block") == F.col("rival_block"))
        .mapInPandas(search_partition, _NEIGHBOUR_SCHEMA)
    )


class _TopKNeighbours:
    """Running top-K neighbours for each token in a block, in descending order of similarity."""

    def __init__(self, tokens: np.ndarray, vector_bytes: bytes, k: int) -> None:
        self.tokens = tokens
        self.directions = _deserialize_vectors(vector_bytes, len(tokens))
        self.count = k
        self.names = np.full((len(tokens), k), "", object)
        self.cosines = np.full((len(tokens), k), -np.inf)

    def meet(
        self, candidates: np.ndarray, vector_bytes: bytes, is_same_block: bool
    ) -> None:
        """Update the top K from a block of candidates sorted by name, excluding self-matches."""
        candidate_vectors = _deserialize_vectors(vector_bytes, len(candidates))
        active_indices = self._contested(candidate_vectors)
        for start in range(0, len(active_indices), _QUERIES_PER_STEP):
            query_indices = active_indices[start : start + _QUERIES_PER_STEP]
            cosines = self.directions[query_indices] @ candidate_vectors.T
            cosines.round(_DECIMALS, out=cosines)
            rows = np.arange(len(query_indices))
            if is_same_block:
                cosines[rows, query_indices] = -np.inf
            names = [self.names[query_indices]]
            top_cosines = [self.cosines[query_indices]]
            for _ in range(self.count):
                columns = cosines.argmax(axis=1)
                names.append(candidates[columns])
                top_cosines.append(cosines[rows, columns])
                cosines[rows, columns] = -np.inf
            self._keep_best(
                query_indices, np.column_stack(names), np.column_stack(top_cosines)
            )

    def ranked(self) -> pd.DataFrame:
        """Return one row per token and neighbour, with its rank and similarity."""
        rows, columns = np.nonzero(self.cosines != -np.inf)
        return pd.DataFrame(
            {
                "token": self.tokens[rows],
                "neighbour_rank": columns + 1,
                "neighbour": self.names[rows, columns],
                "similarity": self.cosines[rows, columns],
            }
        )

    def _contested(self, candidate_vectors: np.ndarray) -> np.ndarray:
        """Return indices of tokens whose top K may change, using float32 with an error bound."""
        query_vectors = self.directions.astype(np.float32)
        candidate_vectors = candidate_vectors.astype(np.float32)
        max_cosines = np.full(len(query_vectors), -np.inf, np.float32)
        for start in range(0, len(candidate_vectors), _QUERIES_PER_STEP):
            approx_cosines = (
                candidate_vectors[start : start + _QUERIES_PER_STEP] @ query_vectors.T
            )
            np.maximum(max_cosines, approx_cosines.max(axis=0), out=max_cosines)
        tolerance = (query_vectors.shape[1] + 2) * np.finfo(np.float32).eps
        return np.flatnonzero(
            ~(max_cosines + tolerance < self.cosines.min(axis=1, initial=np.inf))
        )

    def _keep_best(
        self, query_indices: np.ndarray, names: np.ndarray, cosines: np.ndarray
    ) -> None:
        name_ranks = names.argsort(axis=1).argsort(axis=1)
        order = np.lexsort((name_ranks, -cosines))[:, : self.count]
        self.names[query_indices] = np.take_along_axis(names, order, axis=1)
        self.cosines[query_indices] = np.take_along_axis(cosines, order, axis=1)


def _serialize_block(block: pd.DataFrame) -> pd.DataFrame:
    """Pack a block into one row: its sorted tokens and their unit-vector matrix as bytes."""
    block = block.sort_values("token")
    vectors = np.stack(block["vector"].to_numpy()).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    row = block["block"].iloc[0], block["token"].tolist(), unit_vectors.tobytes()
    return pd.DataFrame([row], columns=["block", "tokens", "directions"])


def _deserialize_vectors(vector_bytes: bytes, num_rows: int) -> np.ndarray:
    return np.frombuffer(vector_bytes, np.float64).reshape(num_rows, -1)
