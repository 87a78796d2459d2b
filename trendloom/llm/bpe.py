"""Byte-level BPE encoding and decoding with the merge ranks of a published tokenizer."""

import base64
from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.batches import with_kernel_columns
from trendloom.llm.columns import text_or_empty
from trendloom.llm.merging import Merger

# Pre-tokenization pattern of the supported vocabularies. Each pre-token is merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all whitespace characters.
_WHITE_SPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_PRE_TOKENS_PER_MERGE = 30_000


class Tokenizer:
    """BPE tokenizer that uses merge ranks as token ids and keeps a bounded pre-token cache."""

    def __init__(self, ranks: Mapping[bytes, int], max_remembered: int = 690_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.ranks = ranks
        self.max_remembered = max_remembered
        self._packed_ids: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Only the driver needs access."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Each distinct word in the batch is encoded once."""
        words, word_offsets = _split_before_words(texts)
        word_dict = words.dictionary_encode()
        packed = self._encode_words(
            word_dict.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids_per_word = pa.array(packed, pa.large_binary()).take(word_dict.indices)
        _, byte_offsets, ids = ids_per_word.buffers()
        id_offsets = np.frombuffer(byte_offsets, np.int64)[word_offsets] // 4
        return pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(ids, np.int32, id_offsets[-1])
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        unknown_id = len(self._tokens) - 1
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, unknown_id)
        )
        tokens = self._tokens.take(pc.if_else(is_in_range, flat_ids, unknown_id))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        # Most words are a single cached pre-token and need no splitting.
        get_cached = self._packed_ids.get
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        packed = list(map(get_cached, words))
        splits = {
            i: pre_tokenize(words[i]) for i, ids in enumerate(packed) if ids is None
        }
        piece_ids = {
            piece: get_cached(piece) for pieces in splits.values() for piece in pieces
        }
        cache_misses = [piece for piece, ids in piece_ids.items() if ids is None]
        for start in range(0, len(cache_misses), _PRE_TOKENS_PER_MERGE):
            pieces = cache_misses[start : start + _PRE_TOKENS_PER_MERGE]
            piece_ids.update(
                zip(pieces, self._merger.merge([piece.encode() for piece in pieces]))
            )
        for i, pieces in splits.items():
            packed[i] = b"".join([piece_ids[piece] for piece in pieces])
        # Skip long pre-tokens: they rarely recur and would leave the cache unbounded in bytes.
        self._remember(
            {piece: piece_ids[piece] for piece in cache_misses if len(piece) <= 32}
        )
        return packed

    def _remember(self, entries: dict[str, bytes]) -> None:
        """Cache entries, evicting the newest when full because frequent pre-tokens appear early."""
        while (
            self._packed_ids
            and len(self._packed_ids) + len(entries) > self.max_remembered
        ):
            self._packed_ids.popitem()
        self._packed_ids.update(entries)

    @cached_property
    def _merger(self) -> Merger:
        return Merger(self.ranks)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        """Token bytes indexed by id, with a trailing null for unknown ids."""
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 2)], pa.binary()
        )


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy word slices and return them with each text's word offset.

    The last offset marks the end. A pre-token always starts at a space followed by non-whitespace,
    and at an ASCII non-letter that follows a letter, so splitting there preserves all pre-tokens.
    """
    _, offsets, data = pa.concat_arrays([texts.cast(pa.large_string())]).buffers()
    text_starts = np.frombuffer(offsets, np.int64, len(texts) + 1)
    content = np.frombuffer(data, np.uint8, text_starts[-1])
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_boundary[spaces[~np.isin(content[spaces + 1], _WHITE_SPACE_LEAD_BYTES)]] = True
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return words, np.searchsorted(boundaries, text_starts)


def encode(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without truncation, special tokens or a shuffle.

    Null or empty text yields an empty array, and duplicate rows are preserved. With ``round_trip``,
    the same pass adds the ``decoded`` bytes so that a job can verify its output.
    """
    get_tokenizer = _broadcast_tokenizer(docs, tokenizer)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_tokenizer().encode(texts)
        return [ids, get_tokenizer().decode(ids)] if round_trip else [ids]

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return with_kernel_columns(
        docs, F.make_valid_utf8(text_or_empty()), schema, encode_batch, ["text"]
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, which is null for a null array or an unknown id.

    The result is binary because a slice of ids may end in the middle of a character.
    """
    get_tokenizer = _broadcast_tokenizer(df, tokenizer)
    ids = F.col("token_ids").try_cast("array<int>")
    return with_kernel_columns(
        df, ids, "decoded binary", lambda batch: [get_tokenizer().decode(batch)]
    )


def _broadcast_tokenizer(
    df: DataFrame, tokenizer: Tokenizer
) -> Callable[[], Tokenizer]:
    """Broadcast the fixed-size vocabulary and return a getter for the worker-local tokenizer.

    Workers reuse broadcast values, so the pre-token cache persists across tasks.
    """
    settings = (dict(tokenizer.ranks), tokenizer.max_remembered)
    broadcast = df.sparkSession.sparkContext.broadcast({"settings": settings})

    def get_worker_tokenizer() -> Tokenizer:
        if "tokenizer" not in broadcast.value:
            broadcast.value["tokenizer"] = Tokenizer(*broadcast.value["settings"])
        return broadcast.value["tokenizer"]

    return get_worker_tokenizer
