"""Explode rows with a normalised ``text`` column into one row per n-gram.

Both explode helpers use an outer explode followed by a filter. With an inner explode, the optimizer
adds an empty-array check and pushes it down towards the scan, tokenising every text three times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.text import clean_tokens, ngrams
from trendloom.functions.times import utc_date
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings

BIGRAM_SIZES = (2,)
UP_TO_TRIGRAMS = (1, 2, 3)


def explode_ngrams(
    rows: DataFrame,
    sizes: Sequence[int] = BIGRAM_SIZES,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per n-gram occurrence, adding ``n``, ``position`` and ``ngram``.

    An n-gram is ``n`` consecutive clean tokens, for each ``n`` in ``sizes``, so it can span removed
    words. Positions are 1-based indices into the clean tokens. Rows with too few tokens are dropped.
    """
    position, n = F.col("offset") + 1, F.col("n")
    return (
        rows.withColumn("tokens", clean_tokens("text", settings))
        .select("*", F.posexplode_outer("tokens").alias("offset", "token"))
        .withColumn("n", F.explode(F.lit(list(sizes))))
        .where(F.col("offset") + n <= F.size("tokens"))
        .select(
            *rows.columns,
            n,
            position.alias("position"),
            F.array_join(F.slice("tokens", position, n), " ").alias("ngram"),
        )
    )


def explode_distinct_bigrams(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct bigram in its text, added as ``ngram``."""
    bigrams = F.array_distinct(ngrams(F.col("tokens"), 2))
    # Exploding a precomputed column stays in codegen, which avoids copying long text per bigram.
    return (
        rows.withColumn("tokens", clean_tokens("text"))
        .withColumn("bigrams", bigrams)
        .select(*rows.columns, F.explode_outer("bigrams").alias("ngram"))
        .where(F.col("ngram").isNotNull())
    )


def daily_distinct_users(searches: DataFrame) -> DataFrame:
    """Count distinct users per bigram and UTC ``search_date`` on which it occurs."""
    return (
        explode_ngrams(searches.withColumn("search_date", utc_date("created_at")))
        .groupBy("ngram", "search_date")
        .agg(F.count_distinct("user_id").alias("num_users"))
    )


def occurrence_counts(
    searches: DataFrame, sizes: Sequence[int] = BIGRAM_SIZES
) -> DataFrame:
    """Compute ``num_occurrences`` per phrase, counting each search identity and position once."""
    identities = searches.groupBy("search_id").agg(F.min("text").alias("text"))
    occurrences = explode_ngrams(identities, sizes)
    return occurrences.groupBy("n", "ngram").agg(F.count("*").alias("num_occurrences"))
