"""Byte-level BPE merging, driven by a hierarchical bitmap of merge ranks."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from struct import pack

import numpy as np

_NO_RANK = 2**31 - 1


class RankQueue:
    """Bucket queue of positions by merge rank, with a two-level bitmap of non-empty buckets."""

    def __init__(self) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._words: defaultdict[int, int] = defaultdict(int)
        self._summary = 0

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping positions without a rank."""
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:end])
            elif rank != _NO_RANK:
                self._buckets[rank] = [positions[start:end]]
                self._words[rank >> 6] |= 1 << (rank & 63)
                self._summary |= 1 << (rank >> 6)

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest rank and its positions, using find-first-set, until the queue is empty."""
        while self._summary:
            index = (self._summary & -self._summary).bit_length() - 1
            word = self._words[index]
            rank = (index << 6) + (word & -word).bit_length() - 1
            self._words[index] &= word - 1
            if not self._words[index]:
                self._summary &= self._summary - 1
            yield rank, np.concatenate(self._buckets.pop(rank))


class Merger:
    """Applies a vocabulary's merges to a batch of pre-tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        merge_rules = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*merge_rules, (2**63 - 1, _NO_RANK)]
        ).T.copy()

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``_NO_RANK`` if it cannot merge."""
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Apply all possible merges and return each pre-token's ids as packed 32-bit integers."""
        tokens = _PreTokenLinkedList(pieces, self)
        for rank, positions in tokens.queue.drain():
            # Skip stale queue entries left by merges of adjacent pairs.
            if len(valid_positions := positions[tokens.pair_ranks[positions] == rank]):
                tokens.merge_at(np.sort(valid_positions), rank)

        is_token = tokens.ids != _NO_RANK
        packed = tokens.ids[is_token].astype(np.int32).tobytes()
        offsets = (4 * is_token.cumsum()[tokens.gaps]).tolist()
        # A pre-token in the vocabulary maps directly to its id, even if no merges produce it.
        return [
            pack("i", self.ranks[piece]) if piece in self.ranks else packed[start:end]
            for piece, start, end in zip(pieces, offsets, offsets[1:])
        ]


class _PreTokenLinkedList:
    """Doubly linked list over byte positions, with unmergeable sentinels between pre-tokens."""

    def __init__(self, pieces: Sequence[bytes], merger: Merger):
        self.rank_of = merger.rank_of
        self.gaps = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        self.ids = merger.byte_ids[
            np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8)
        ]
        self.ids[self.gaps] = _NO_RANK
        positions = np.arange(len(self.ids))
        self.preceding = positions - 1
        self.following = positions + 1
        self.pair_ranks = self.rank_of(self.ids, np.roll(self.ids, -1))
        self.queue = RankQueue()
        self.queue.push(positions, self.pair_ranks)

    def merge_at(self, positions: np.ndarray, rank: int) -> None:
        """Merge the pairs at the sorted positions, equivalent to merging them left to right."""
        starts = self._without_overlaps(positions)
        right_pos = self.following[starts]
        prev_pos = self.preceding[starts]
        next_pos = self.following[right_pos]
        prev_ids = self.ids[prev_pos]
        (adjacent,) = (next_pos[:-1] == starts[1:]).nonzero()
        if len(adjacent):
            prev_pos[adjacent + 1], prev_ids[adjacent + 1] = starts[adjacent], rank
        left_ranks = self.rank_of(prev_ids, rank)
        right_ranks = self.rank_of(rank, self.ids[next_pos])

        # A new lower-rank pair takes priority, so requeue the remaining merges in its pre-token.
        if np.count_nonzero(preempts := np.minimum(left_ranks, right_ranks) < rank):
            prior_preemptions = preempts.cumsum() - preempts
            piece_idx = self.gaps.searchsorted(starts)
            if (
                is_deferred := prior_preemptions
                > prior_preemptions[piece_idx.searchsorted(piece_idx)]
            ).any():
                self.queue.push(positions, self.pair_ranks[positions])
                self.merge_at(starts[~is_deferred], rank)
                return

        self.ids[starts], self.ids[right_pos], self.pair_ranks[right_pos] = (
            rank,
            _NO_RANK,
            _NO_RANK,
        )
        self.following[starts], self.preceding[next_pos] = next_pos, starts
        self.pair_ranks[starts] = right_ranks
        self.pair_ranks[prev_pos] = left_ranks
        self.queue.push(
            np.concatenate([prev_pos, starts]),
            np.concatenate([left_ranks, right_ranks]),
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, starting with the first."""
        overlaps_next = self.following[starts[:-1]] == starts[1:]
        if not np.count_nonzero(overlaps_next):
            return starts
        index = np.arange(len(starts))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps_next), 0, index)
        )
        return starts[(index - run_start) % 2 == 0]
