"""All credentials in this module are synthetic test data."""

import random
import string

import pytest

from tests.llm import corpora
from tests.llm.corpora import table
from trendloom.llm.secret_scan import DICTIONARY, fit_secret_model, scan_secrets

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
DOCUMENTS_SCHEMA = "doc_id long, text string, path string"
FAKE_SECRET = "q7Zr2LmX9vB4tK1wYc8D"


def make_findings(seed, count):
    """Yield labelled secrets and false positives distinguishable only by dictionary words, context or path."""
    rng = random.Random(seed)
    for _ in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
        )
        prefix = rng.choice(["password=", 'api_key = "', "token: "])
        yield key, prefix, "", rng.choice(["app/main.py", "", None]), True
        yield rng.choice(
            [
                ("_".join(rng.sample(DICTIONARY, 4)), prefix, "", "app/main.py", False),
                (key, "checksum: ", None, "app/main.py", False),
                (key, prefix, "", "tests/login.py", False),
            ]
        )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "", "", "", True), (FAKE_SECRET, "", "", "", None)]
    return fit_secret_model(
        table(spark, [*make_findings(0, 300), *invalid_rows], FINDINGS_SCHEMA)
    )


def test_locates_and_classifies_held_out_findings(spark, model):
    held_out = list(make_findings(1, 150))
    docs = [
        (n, f"é😀 {before}{value} end", path)
        for n, (value, before, _, path, _) in enumerate(held_out)
    ]
    findings = corpora.collect_sorted_by_id(
        scan_secrets(table(spark, docs, DOCUMENTS_SCHEMA), model)
    )
    assert [docs[r.doc_id][1][r.start : r.end] for r in findings] == [
        example[0] for example in held_out
    ]
    assert sum(
        row.is_secret == example[-1] for row, example in zip(findings, held_out)
    ) >= 0.97 * len(docs)


def test_extracts_secret_candidates(spark, model):
    pem_block = "-----BEGIN PRIVATE KEY-----\nQUJD\n-----END PRIVATE KEY-----"
    text = f"{pem_block} db://me:hunter22@host plain {FAKE_SECRET}. Incomprehensibilities, https://example.com"
    findings_df = scan_secrets(
        table(spark, [(0, text, "")], DOCUMENTS_SCHEMA), model
    ).orderBy("start")
    assert [row.value for row in findings_df.collect()] == [
        pem_block,
        "hunter22",
        FAKE_SECRET,
    ]


def test_handles_edge_case_rows(spark, model, capsys):
    long_text = f"{'a' * 300_000} {'word ' * 100_000}password={FAKE_SECRET}"
    input_rows = [
        (0, None, None),
        (1, "", ""),
        (2, long_text, ""),
        *[(None, f"token: {FAKE_SECRET}", None)] * 2,
    ]
    docs = corpora.with_conflicting_columns(table(spark, input_rows, DOCUMENTS_SCHEMA))
    findings_df = scan_secrets(docs, model)
    assert [
        (row.doc_id, row.end, row.is_secret)
        for row in findings_df.orderBy("end").collect()
    ] == [
        *[(None, 27, True)] * 2,
        (2, len(long_text), True),
    ]
    assert scan_secrets(docs.limit(0), model).collect() == []
    corpora.assert_no_python_or_shuffle(findings_df, capsys)


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both"):
        fit_secret_model(table(spark, [], FINDINGS_SCHEMA))
