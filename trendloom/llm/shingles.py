"""Executor-side functions for near-duplicate detection: shingling, MinHash and pair verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. Signatures have ``coordinates`` values. The false negative rate is at most
    ``miss_rate`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.coordinates) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and the sizes must be positive"
            )

    @property
    def min_collisions(self) -> int:
        """The highest signature collision threshold that stays within ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    def is_met(self, overlap, size, other_size):
        """Check the Jaccard threshold from intersection and set sizes, as scalars or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles.

    A text with fewer than ``width`` words forms a single shingle. On bytes, ``lower`` only affects
    A-Z and ``split`` only splits on ASCII whitespace.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> list[pa.Array]:
    """Compute each text's shingle count, set digest (null if empty) and MinHash signature."""
    seeds = (
        xxhash.xxh3_64_intdigest(str(n).encode()) | 1
        for n in range(similarity.coordinates)
    )
    multipliers = np.fromiter(seeds, np.uint64)[:, None]
    signatures = np.full(
        (len(texts), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
    )
    sizes, digests = [], []
    for shingles, signature in zip(_shingle_sets(texts, similarity), signatures):
        sizes.append(len(shingles))
        digests.append(
            xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
        )
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = multipliers * shingles[start : start + _SHINGLES_PER_STEP]
            np.minimum(signature, permuted.min(axis=1), out=signature)
    offsets = np.arange(len(texts) + 1) * len(multipliers)
    signature_array = pa.ListArray.from_arrays(
        offsets, signatures.view(np.int64).ravel()
    )
    return [
        pa.array(sizes, pa.int64()),
        pa.array(digests, pa.binary()),
        signature_array,
    ]


def confirm_pairs(
    pairs: pa.StructArray, similarity: SimilarityConfig
) -> list[pa.Array]:
    """Check each pair of texts against the Jaccard threshold using their full shingle sets."""
    left_sets, right_sets = (
        _shingle_sets(texts, similarity) for texts in pairs.flatten()
    )
    is_match = [
        similarity.is_met(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
        for a, b in zip(left_sets, right_sets)
    ]
    return [pa.array(is_match, pa.bool_())]


class _PostingBlock:
    """Columnar view of one block of a posting list."""

    def __init__(self, block: pa.ListScalar):
        nodes, stars, sizes, signatures, prefixes = block.values.flatten()
        self.nodes = nodes.to_numpy()
        self.stars = stars.to_numpy()
        self.sizes = sizes.to_numpy()
        self.signatures = signatures.flatten().to_numpy().reshape(len(nodes), -1)
        self.prefixes = prefixes


def count_collisions(
    tiles: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's candidate pairs that meet the collision threshold, as adjacency lists.

    A pair can occur in many posting lists, so it is only emitted from the rarest one. Pairs in the
    same cluster (``star``) are skipped, as are those whose set sizes rule out a match. Both nodes
    of a pair get a row, but only one lists the other in ``partners``.
    """
    threshold = similarity.min_collisions
    schema = pa.schema(
        {
            **dict.fromkeys(["tile", "node", "star"], pa.int64()),
            "partners": pa.list_(pa.int64()),
        }
    )
    for batch in tiles:
        for tile, coordinate, is_diagonal, *blocks in zip(*batch.columns):
            left, right = map(_PostingBlock, blocks)
            adjacency = {}
            is_partner = np.zeros(len(right.nodes), bool)
            for row, prefix in enumerate(left.prefixes.to_pylist()):
                size = left.sizes[row]
                is_eligible = right.stars != left.stars[row]
                is_eligible &= similarity.is_met(
                    np.minimum(size, right.sizes), size, right.sizes
                )
                if is_diagonal.as_py():
                    is_eligible &= right.nodes > left.nodes[row]
                candidates = np.flatnonzero(is_eligible)
                collides = right.signatures[candidates] == left.signatures[row]
                already_seen = collides[
                    :, prefix[: prefix.index(coordinate.as_py())]
                ].any(axis=1)
                candidates = candidates[
                    (collides.sum(axis=1) >= threshold) & ~already_seen
                ]
                if len(candidates):
                    adjacency[left.nodes[row], left.stars[row]] = right.nodes[
                        candidates
                    ]
                    is_partner[candidates] = True
            for member in zip(right.nodes[is_partner], right.stars[is_partner]):
                adjacency.setdefault(member, [])
            if adjacency:
                columns = [
                    [tile.as_py()] * len(adjacency),
                    *zip(*adjacency),
                    [*adjacency.values()],
                ]
                yield pa.record_batch([list(column) for column in columns], schema)


def verify_tile(members: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify a tile's candidate pairs on full shingle sets and return edges between their clusters.

    Pairs whose clusters (``star``) are already connected are skipped, which preserves connectivity.
    """
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    stars = members["star"].to_numpy().copy()
    sets = list(_shingle_sets(members["text"], similarity))
    sizes = np.array([len(shingles) for shingles in sets])
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(vocabulary), np.int32)
    edges = []
    for row, partners in enumerate(members["partners"]):
        indices = np.searchsorted(nodes, partners.values.to_numpy())
        indices = indices[stars[indices] != stars[row]]
        if not len(indices):
            continue
        in_current_set[sets[row]] = 1
        hits = in_current_set[np.concatenate([sets[index] for index in indices])]
        in_current_set[sets[row]] = 0
        overlap = np.add.reduceat(
            hits, np.cumsum(sizes[indices]) - sizes[indices], dtype=np.int64
        )
        matched = np.unique(
            stars[indices[similarity.is_met(overlap, sizes[row], sizes[indices])]]
        )
        edges += [{"src": stars[row], "dst": star} for star in matched]
        stars[np.isin(stars, matched)] = stars[row]
    return pa.Table.from_pylist(
        edges, pa.schema({"src": pa.int64(), "dst": pa.int64()})
    )


def _shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    encoded = texts.cast(pa.large_binary())
    return (shingle_set(text.as_py(), similarity.shingle_words) for text in encoded)
