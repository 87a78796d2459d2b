"""The abusive sentences in this module are synthetic test data."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, make_documents, random_words, table
from trendloom.llm.queries import read_table, toxicity_scores
from trendloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

EXPECTED_WEIGHTS = {
    "Take out the trash": [1],
    "You are an idiot": [2.5],
    "You’re a stupid idiot!": [2.5 + 2.5 * 1.5],
    "You are not an idiot": [2.5 * 0.05],
    "It was not dumb but pathetic": [0.05 + 1],
    "A witness said that you are an idiot": [2.5 * 0.05],
    "That was said. You idiot": [2.5],
    "I will kill you": [4],
    "I would never hurt you": [4 * 0.05],
    "Kill the process before you leave": [],
    "An idiotic scumble": [],
    "Moron. Loser": [1, 1],
    "": [],
}


def make_labels(spark, flags):
    return table(spark, enumerate(flags), "doc_id long, toxic int")


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    scored = collect_sorted_by_id(
        score_toxicity(make_documents(spark, EXPECTED_WEIGHTS))
    )
    weights = {
        row.text: [match.weight for match in row.toxic_clauses] for row in scored
    }
    assert weights == {
        text: pytest.approx(expected) for text, expected in EXPECTED_WEIGHTS.items()
    }


def test_handles_edge_case_rows(spark, capsys):
    long_text = "all is well " * 100_000
    texts = [None, "", long_text, f"{long_text} I will kill you", *["you moron"] * 2]
    docs = corpora.with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "toxicity", F.lit(9)
    )
    scores = [row.toxicity for row in collect_sorted_by_id(score_toxicity(docs))]
    assert scores[:3] == [0, 0, 0] and 0.3 < scores[4] == scores[5] < scores[3] < 1
    assert collect_sorted_by_id(drop_toxic(docs)) == collect_sorted_by_id(docs)[:3]
    assert drop_toxic(docs.limit(0)).collect() == []
    corpora.assert_no_python_or_shuffle(
        score_toxicity(spark.range(1).toDF("text")), capsys
    )


def test_learns_stems_without_overfitting_to_duplicate_documents(spark):
    rng = random.Random(0)

    def make_text(*terms):
        return " ".join([*random_words(rng, 15), *terms, *random_words(rng, 15)])

    toxic = [make_text(f"grolm{a}", f"grolm{b}") for a, b in zip("aeiouy", "bcdfgh")]
    toxic += [f"bystander {toxic[0]}"] * 30
    clean = [make_text("grolsch") for _ in range(40)]
    docs = make_documents(spark, [*toxic, *clean, None, "unlabelled"])
    labels = make_labels(spark, [*[1] * len(toxic), *[0] * len(clean), 1, None])
    model = fit_toxicity(docs.union(docs), labels.union(labels))
    assert model.insult_stems == ("grolm",)

    unseen_docs = make_documents(
        spark, ["a grolmish one", "a bystander", "it is not grolmish"]
    )
    assert [
        row.doc_id for row in collect_sorted_by_id(drop_toxic(unseen_docs, model))
    ] == [1, 2]


def test_clean_text_does_not_dilute_passage_of_learned_insults(spark):
    rng = random.Random(0)

    def make_text(length, num_insults=0):
        filler = "all is well. " * (length // 13 // (num_insults + 1))
        return filler + "".join(
            f"grolm{'aeiou'[n % 5]} {filler}" for n in range(num_insults)
        )

    toxic = [make_text(length, length // 375) for length in range(750, 3_000, 150)]
    clean = [
        make_text(length, int(rng.random() < length / 20_000))
        for length in range(500, 9_000, 100)
    ]
    labels = make_labels(spark, [1] * len(toxic) + [0] * len(clean))
    model = fit_toxicity(make_documents(spark, toxic + clean), labels)

    toxic_passage = make_text(1_500, 4)
    benign_text = make_text(500_000, 20)
    padded = benign_text + toxic_passage + benign_text
    benign_texts = [benign_text, benign_text.replace(".", ""), make_text(5_000, 1)]
    toxic_texts = [
        toxic_passage + make_text(3_000),
        padded,
        padded.replace(".", ""),
        make_text(100_000, 80) + benign_text,
    ]
    docs = make_documents(spark, benign_texts + toxic_texts)
    assert [row.doc_id for row in collect_sorted_by_id(drop_toxic(docs, model))] == [
        0,
        1,
        2,
    ]


def test_empty_labels_return_unfitted_model(spark):
    assert (
        fit_toxicity(make_documents(spark, ["you idiot"]), make_labels(spark, []))
        == ToxicityModel()
    )


def test_held_out_precision_and_recall(spark, sample_dir):
    corpus_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores = toxicity_scores(spark, corpus_dir).where("held_out")
    held_out = scores.join(read_table(spark, corpus_dir, "labels"), "doc_id").toPandas()
    true_positives = (held_out.predicted * held_out.toxic).sum()
    assert true_positives >= 0.85 * held_out.toxic.sum() > 0
    assert true_positives >= 0.9 * held_out.predicted.sum()
