"""Pipeline that converts raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns. Documents with null or empty text pass
every filter and produce no tokens, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm import bpe
from trendloom.llm.columns import text_or_empty, unique_column_name, word_count
from trendloom.llm.minhash import drop_near_duplicates
from trendloom.llm.mixing import mix_sources
from trendloom.llm.pii import fit_pii_model, redact_pii
from trendloom.llm.pii_examples import generate_synthetic_examples
from trendloom.llm.queries import (
    TRAINING_MIX,
    load_production_tokenizer,
    read_table,
    training_labels,
)
from trendloom.llm.toxicity import drop_toxic, fit_toxicity
from trendloom.sources.scratch import replace_checkpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the grammar-based toxicity model on the corpus labels and drop flagged documents."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    redacted = redact_pii(docs, fit_pii_model(generate_synthetic_examples(spark)))
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs, word_count(F.col("text")), TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token ids; ``is_lossless`` flags whether they decode to the original."""
    digest_col = unique_column_name(docs, "text_digest")
    hashed_docs = docs.withColumn(
        digest_col, F.xxhash64(text_or_empty().cast("binary"))
    )
    return (
        bpe.encode(hashed_docs, load_production_tokenizer(), round_trip=True)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("is_lossless", F.xxhash64("decoded") == F.col(digest_col))
        .drop(digest_col, "decoded")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each as Parquet to the shared checkpoint directory.

    Each checkpoint is deleted once the next one is written. The final checkpoint is deleted when
    the application exits, so callers must write the result to permanent storage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_checkpoint(docs, stage(spark, docs, sf_dir))
    return docs
