import random

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents,
    random_words,
    shingle_set,
    table,
)
from trendloom.llm import fingerprints
from trendloom.llm.fingerprints import fingerprint_documents, merge_sketches_by_group

WORDS = random_words(random.Random(0), 40_000)


def part(start, end):
    return " ".join(WORDS[start:end])


def estimate_overlap_metrics(spark, pairs, k):
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    sketches_df = pairs_df.withColumns(
        {name: fingerprints.sketch(F.col(name), k) for name in "ab"}
    )
    metrics = (
        fingerprints.estimate_jaccard(a, b, k),
        fingerprints.estimate_containment(a, b, k),
        fingerprints.estimate_distinct_shingles(a, k),
    )
    return [row[1:] for row in collect_sorted_by_id(sketches_df.select("n", *metrics))]


def exact_overlap_metrics(text_a, text_b):
    a, b = shingle_set(text_a), shingle_set(text_b)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_small_set_estimates_are_exact(spark):
    pairs = [
        (part(0, 100), part(40, 160)),
        (part(10, 30), part(0, 90)),
        ("a b", "a b c"),
    ]
    assert estimate_overlap_metrics(spark, pairs, 128) == [
        pytest.approx(exact_overlap_metrics(*pair)) for pair in pairs
    ]


def test_large_set_estimates_are_within_sketch_error(spark):
    pairs = [(part(0, 20_000), part(start, 40_000)) for start in (0, 10_000, 20_000)]
    for estimates, pair in zip(
        estimate_overlap_metrics(spark, pairs, 1024), pairs, strict=True
    ):
        assert estimates[:2] == pytest.approx(
            exact_overlap_metrics(*pair)[:2], abs=0.06
        )
        assert estimates[2] == pytest.approx(exact_overlap_metrics(*pair)[2], rel=0.1)


def test_empty_and_equal_texts(spark):
    pairs = [(None, " \n"), ("", "a"), ("a", None), ("Red  Coat", "red\tcoat ")]
    assert estimate_overlap_metrics(spark, pairs, 8) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_merged_partial_sketches_match_full_document_sketch(spark, capsys):
    texts = [
        part(0, 3000),
        part(0, 1004),
        part(1000, 3000),
        part(1000, 3000),
        None,
        None,
    ]
    docs = fingerprint_documents(
        corpora.with_conflicting_columns(make_documents(spark, texts))
    )
    full_sketch, sketch_a, sketch_b = (
        row.fingerprint for row in collect_sorted_by_id(docs)[:3]
    )
    assert len(full_sketch) == 128
    merged_sketch = fingerprints.merge(F.lit(sketch_a), F.lit(sketch_b))
    assert spark.range(1).select(merged_sketch).first()[0] == full_sketch

    parts_df = docs.where("doc_id > 0").withColumn(
        "value", F.when(F.col("doc_id") == 5, "blank")
    )
    assert dict(merge_sketches_by_group(parts_df, ["value"]).collect()) == {
        None: full_sketch,
        "blank": [],
    }
    assert merge_sketches_by_group(parts_df.limit(0), ["value"]).collect() == []
    corpora.assert_extra_columns_preserved(docs.first())
    corpora.assert_no_python_or_shuffle(
        fingerprint_documents(spark.range(1).toDF("text")), capsys
    )
