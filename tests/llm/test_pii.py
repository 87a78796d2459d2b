"""Tests for PII detection and redaction. All personal data is synthetic."""

import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, make_documents
from trendloom.llm.pii import find_pii, fit_pii_model, redact_pii
from trendloom.llm.pii_examples import generate_synthetic_examples
from trendloom.llm.trees import TreeEnsemble, feature_array


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 16 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_spans_flagged_certain_match_reference_patterns(spark, model):
    rng = random.Random(0)
    parts = "a@b.c|x|@|.|-|+|_| |\n|😀|0|1|25|007|256|1.2.3.4|.199|+1 (555) 010|4111111111111111"
    texts = [
        "".join(rng.choices(parts.split("|"), k=rng.randint(1, 14))) for _ in range(600)
    ]
    for row in find_pii(make_documents(spark, texts), model).collect():
        assert {span[:3] for span in row.pii_spans if span.is_certain} == {
            (pii_type, *match.span())
            for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, row.text)
            if is_valid(match[0])
        }, row.text


def test_held_out_accuracy(spark, model):
    rows = find_pii(
        generate_synthetic_examples(spark, size=600, seed=1), model
    ).collect()
    num_correct = sum([span[:3] for span in row.pii_spans] == row.spans for row in rows)
    assert num_correct >= 0.95 * len(rows)


def test_redaction_uses_context_and_merges_overlapping_spans(spark, model):
    expected = {
        "Please call 0125550199 today": "Please call [PHONE] today",
        "Your order 0125550199 has shipped": "Your order 0125550199 has shipped",
        "She was born 1984-03-12.": "She was born [BIRTH_DATE].",
        "It was released 1984-03-12.": "It was released 1984-03-12.",
        "😀 robin [at] example [dot] com é": "😀 [EMAIL] é",
        "+1 (269) 555-0196 4111111111111111": "[PHONE] [CARD]",
        "me@192.0.2.1 and 192.0.2.1": "[EMAIL] and [IP]",
        "Licensed under version 2.0 at last": "Licensed under version 2.0 at last",
    }
    redacted = collect_sorted_by_id(redact_pii(make_documents(spark, expected), model))
    assert [row.text for row in redacted] == list(expected.values())


def test_handles_edge_case_rows(spark, model, capsys):
    repetitive_text = f"{'a' * 100_000} x {'7' * 100_000} x {'1 ' * 200}x"
    texts = [
        None,
        "",
        f"{repetitive_text} a@b.co",
        "to a@b.co, " * 3_000,
        "a@b.co",
        "a@b.co",
    ]
    docs = corpora.with_conflicting_columns(make_documents(spark, texts))
    redacted = collect_sorted_by_id(redact_pii(docs, model))
    expected = [text and text.replace("a@b.co", "[EMAIL]") for text in texts]
    assert [row.text for row in redacted] == expected
    corpora.assert_extra_columns_preserved(redacted[0])
    empty_df = find_pii(
        spark.range(1).selectExpr("string(id) AS text").where("id > 0"), model
    )
    assert empty_df.collect() == []
    corpora.assert_no_python_or_shuffle(empty_df, capsys)


def test_tree_ensemble_expression_matches_mllib_margin(spark):
    x, y = F.col("id") % 17, F.col("id") % 5
    train_df = spark.range(200, numPartitions=1).select(
        feature_array(x, y).alias("features"), (x > 3 * y).alias("label")
    )
    estimator = GBTClassifier(maxIter=3, maxDepth=3, seed=0)
    margin = TreeEnsemble.fit(estimator, train_df).total(F.col("features"))
    vectors_df = train_df.withColumn("margin", margin).withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("label").cast("double"),
        }
    )
    scored_df = estimator.fit(vectors_df).transform(vectors_df)
    actual, expected = zip(
        *scored_df.select(
            "margin", vector_to_array(scored_df.rawPrediction)[1]
        ).collect()
    )
    assert actual == pytest.approx(expected)
