"""End-to-end pipeline tests. All data, including toxic text and email addresses, is synthetic."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, random_words, table
from trendloom.llm import bpe
from trendloom.llm.queries import load_production_tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, docs):
    rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in docs
    ]
    docs_df = corpora.with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = table(spark, [(0, 0), (2, 1), (3, None)], "doc_id long, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(0)
    original = random_words(rng, 97)
    filler = " ".join(random_words(rng, 100))
    docs = [
        *[(0, " ".join(original), "a")] * 2,
        (1, " ".join(replace_random_words(rng, original, 1)), "a"),
        (2, "you are an idiot", "a"),
        (3, "write to robin@example.com", "a"),
        (4, None, "a"),
        (5, "", "a"),
        *((n, f"{filler} {' '.join(random_words(rng, 100))}", None) for n in (6, 7)),
    ]
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs))
    rows = bpe.decode(result, load_production_tokenizer()).collect()

    # After filtering, source "a" has 100 of the 500 words and is upsampled 3x, leaving a budget
    # of 200 words for the null source.
    expected_texts = {0: " ".join(original), 3: "write to [EMAIL]", 4: "", 5: ""}
    copy_counts = Counter(
        (row.doc_id, row.decoded.decode()) for row in rows if row.source == "a"
    )
    assert copy_counts == dict.fromkeys(expected_texts.items(), 3)
    assert sum(row.source is None for row in rows) == 1
    assert all(row.is_lossless and row.n_tokens == len(row.token_ids) for row in rows)
    assert {row.n_chars for row in rows if row.doc_id == 3} == {16}
    corpora.assert_extra_columns_preserved(rows[0])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
