"""Distinguish product names from chance co-occurrences and fragments of longer names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.text import first_words, last_words
from trendloom.operators.joins import skew_join
from trendloom.operators.phrases import UP_TO_TRIGRAMS, occurrence_counts
from trendloom.plans.history.tables import clean_searches
from trendloom.sources.scratch import checkpoint


def phrase_collocations(
    spark: SparkSession, source_dir: str, min_occurrences: int = 5
) -> DataFrame:
    """Compute each bigram's lift: the ratio of its observed to its expected frequency.

    ``lift`` is 1 for independent words. ``follow_share`` is the conditional probability of the
    second word given the first.
    """
    count = F.col("num_occurrences")
    bigrams = checkpoint(occurrence_counts(clean_searches(spark, source_dir)))
    total = bigrams.agg(F.sum(count)).scalar()
    bigrams = bigrams.withColumns(
        {"first": first_words("ngram"), "second": last_words("ngram")}
    )
    first_word_counts = bigrams.groupBy("first").agg(F.sum(count).alias("as_first"))
    second_word_counts = bigrams.groupBy("second").agg(F.sum(count).alias("as_second"))
    follow_share = count / F.col("as_first")
    return (
        bigrams.where(count >= min_occurrences)
        .transform(skew_join, first_word_counts, ["first"])
        .transform(skew_join, second_word_counts, ["second"])
        .select(
            "ngram",
            count,
            (follow_share * total / F.col("as_second")).alias("lift"),
            follow_share.alias("follow_share"),
        )
    )


def fragment_phrases(
    spark: SparkSession,
    source_dir: str,
    min_occurrences: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Find unigrams and bigrams that mostly occur within a single phrase one word longer."""
    counts = occurrence_counts(clean_searches(spark, source_dir), UP_TO_TRIGRAMS)
    count = F.col("num_occurrences")
    full_count = F.col("full_occurrences")
    # Filter early: a phrase below this threshold can be neither a fragment nor its full phrase.
    phrases = checkpoint(counts.where(count * 100 >= min_occurrences * min_percent))

    is_trigram = F.col("n") == 3
    subphrases = F.array(
        F.when(is_trigram, first_words("ngram", 2)).otherwise(first_words("ngram")),
        F.when(is_trigram, last_words("ngram", 2)).otherwise(last_words("ngram")),
    )
    top_extensions = (
        phrases.where(F.col("n") > 1)
        .select(
            F.col("ngram").alias("full_phrase"),
            count,
            F.explode(subphrases).alias("part"),
        )
        .groupBy(F.col("part").alias("ngram"))
        .agg(
            F.min_by("full_phrase", F.struct(-count, "full_phrase")).alias(
                "full_phrase"
            ),
            F.max(count).alias("full_occurrences"),
        )
    )
    return (
        phrases.where(count >= min_occurrences)
        .join(top_extensions, "ngram")
        .where(full_count * 100 >= count * min_percent)
        .select("ngram", count, "full_phrase", full_count)
    )
