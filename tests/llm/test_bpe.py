import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, make_documents, table
from trendloom.llm import bpe
from trendloom.llm.queries import load_production_tokenizer

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARS = " \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\ufeff'stdlma1²é中😀.\x00Z@[`{"


@pytest.fixture(scope="module")
def tokenizer():
    return load_production_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_tiktoken_encoder(tokenizer.ranks)


def make_tiktoken_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=5))
def test_edge_case_texts_match_tiktoken_and_round_trip(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(["left out", *texts])[1:])
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(40))
def test_handles_merges_that_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)})
    ranks = SINGLE_BYTES | dict(zip(tokens, rng.sample(range(256, 9000), len(tokens))))
    reference_encoder = make_tiktoken_encoder(ranks)
    texts = ["".join(rng.choices("ab", k=length)) for length in range(1, 120)]
    assert bpe.Tokenizer(ranks).encode(pa.array(texts)).to_pylist() == [
        *map(reference_encoder, texts)
    ]


def test_full_cache_does_not_change_token_ids(tokenizer, expected_ids):
    text = "one two three four five six one two"
    small_cache_tokenizer = bpe.Tokenizer(tokenizer.ranks, max_remembered=2)
    assert small_cache_tokenizer.encode(pa.array([text])).to_pylist() == [
        expected_ids(text)
    ]


def test_handles_edge_case_rows_and_very_long_pre_tokens(
    spark, tokenizer, expected_ids
):
    long_word = "".join(random.Random(0).choices("etaoin", k=20_000))
    texts = [
        None,
        "",
        "<|endoftext|>",
        "a" * 20_001,
        long_word,
        "word " * 700_000,
        "same",
        "same",
    ]
    docs = corpora.with_conflicting_columns(make_documents(spark, texts))
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(docs.coalesce(1), tokenizer), tokenizer)
    )
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    corpora.assert_extra_columns_preserved(rows[0])
    assert bpe.encode(docs.limit(0), tokenizer, round_trip=True).collect() == []


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1], [2**40]]
    ids_df = table(spark, enumerate(id_lists), "doc_id long, token_ids array<long>")
    decoded = collect_sorted_by_id(bpe.decode(ids_df, bpe.Tokenizer(SINGLE_BYTES)))
    assert [row.decoded for row in decoded] == [b"hi", b"", *[None] * 5]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        bpe.Tokenizer({b"a": 0})
