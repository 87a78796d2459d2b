import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    brute_force_components,
    make_documents,
    replace_random_words,
    random_words,
    shingle_set,
    table,
)
from trendloom.llm.minhash import drop_near_duplicates, near_duplicate_groups
from trendloom.llm.shingles import SimilarityConfig, sketch


def make_edge_case_corpus():
    """Build a corpus of near-duplicate edge cases.

    Includes a loosely connected cluster, a transitive chain, pairs on both sides of the
    similarity threshold, shared boilerplate, and very long, null, blank and non-ASCII texts.
    """
    rng = random.Random(0)
    original = random_words(rng, 150)
    chain_words = random_words(rng, 500)
    boilerplate = random_words(rng, 70)
    long_text = random_words(rng, 30_000)
    texts = [replace_random_words(rng, original, rng.randint(0, 7)) for _ in range(120)]
    texts += [chain_words[start : start + 100] for start in range(0, 400, 12)]
    texts += [boilerplate + random_words(rng, rng.randint(8, 30)) for _ in range(60)]
    for prefix_length in (64, 63) * 10:
        words = random_words(rng, 84)
        texts += [words, words[:prefix_length]]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        long_text[:20_000] + random_words(rng, 10_000),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\x0bB ",
        "a b c",
        "É",
        "é",
        "a\xa0b",
    ]
    edge_cases += ["x " * 9, "x " * 5]
    corpus = [" ".join(words) for words in texts] + edge_cases
    rng.shuffle(corpus)
    return corpus


def test_signature_collision_rate_approximates_jaccard_similarity():
    words = random_words(random.Random(1), 1004)
    texts = pa.array([" ".join(words), " ".join(words[:754])])
    shingle_counts, _, signatures = sketch(texts, SimilarityConfig(coordinates=2048))
    assert shingle_counts.to_pylist() == [1000, 750]
    assert np.equal(*signatures.to_pylist()).mean() == pytest.approx(0.75, abs=0.03)


def test_collision_threshold_depends_on_miss_rate():
    assert SimilarityConfig().min_collisions == 32
    assert SimilarityConfig(miss_rate=0.01).min_collisions == 40
    assert SimilarityConfig(percent=100).min_collisions == 64


@pytest.mark.parametrize("shingles_per_block", [4_000, 1 << 19])
def test_duplicate_groups_match_brute_force(spark, shingles_per_block):
    texts = make_edge_case_corpus()
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), shingles_per_block=shingles_per_block
    )
    assert sorted_rows(groups_df) == [
        (doc_id, len(shingle_set(texts[doc_id])), component, doc_id == component)
        for doc_id, component in enumerate(brute_force_components(texts))
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    expected = [
        (1, "a b"),
        (1, "same id"),
        (3, "twice"),
        (4, None),
        (5, None),
        (None, "unnamed"),
    ]
    duplicates = [(2, "A B"), (None, "a  b"), (3, "twice"), (None, "unnamed")]
    docs = corpora.with_conflicting_columns(
        table(spark, expected + duplicates, "doc_id long, text string")
    )
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(expected)
    for row in deduplicated_rows:
        corpora.assert_extra_columns_preserved(row)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
