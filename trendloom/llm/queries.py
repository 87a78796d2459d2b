"""Reports that run the corpus operators with production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm import bpe, toxicity
from trendloom.llm.columns import word_count
from trendloom.llm.minhash import near_duplicate_groups
from trendloom.llm.mixing import MixConfig, plan_copies
from trendloom.llm.pii import find_pii, fit_pii_model
from trendloom.llm.pii_examples import generate_synthetic_examples
from trendloom.llm.pii_patterns import DETERMINISTIC_PATTERNS, KINDS
from trendloom.llm.search import is_valid_vector, nearest_neighbours
from trendloom.sources.scratch import checkpoint

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TRAINING_MIX = MixConfig(weights=(5, 2, 1), share=1.0, max_repeats=3)

# DuckDB equivalent of ``quantised_neighbours``.
QUANTISED_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def load_production_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Flag the 25% of documents whose labels are reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, corpus_dir, "labels").where(~is_held_out())


def quantised_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 5 neighbours by quantised inner product for each id divisible by 50."""
    quantised = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = (
        read_table(spark, corpus_dir, "embeddings")
        .where(is_valid_vector(F.col("embedding")))
        .select("vec_id", quantised.alias("embedding"))
    )
    return nearest_neighbours(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    docs = read_table(spark, corpus_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, corpus_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_clauses").alias("n_clauses"),
    )


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    token_ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return bpe.encode(
        docs, load_production_tokenizer(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans formatted as ``kind:start:end``.

    Also reports per-kind counts and a digest, both covering only the deterministic matches.
    """

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        spans_by_kind = F.concat(*(filter_by_kind(spans, kind) for kind in KINDS))
        entries = F.transform(
            spans_by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    docs = read_table(spark, corpus_dir, "documents")
    rule_spans = F.filter("pii_spans", lambda span: span["is_certain"])
    counts = (
        F.size(filter_by_kind(rule_spans, rule.kind))
        .cast("long")
        .alias(f"n_{rule.kind}")
        for rule in DETERMINISTIC_PATTERNS
    )
    return find_pii(docs, fit_pii_model(generate_synthetic_examples(spark))).select(
        "doc_id",
        *counts,
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix and its source's target."""
    docs = read_table(spark, corpus_dir, "documents")
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_plan = plan_copies(doc_sizes, F.col("size"), TRAINING_MIX)
    return copy_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
