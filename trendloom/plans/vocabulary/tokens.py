"""Token-level analyses for finding stop word candidates and misspellings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.scores import has_conversions
from trendloom.functions.text import clean_tokens, tokenize
from trendloom.operators.joins import skew_join
from trendloom.operators.ordered import number_rows
from trendloom.operators.trends import get_top_bigrams, phrase_scores
from trendloom.plans.history.tables import clean_searches, search_identities
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.schemas import SCORED_COLUMNS
from trendloom.sources.scratch import checkpoint

# Edit pattern markers for any single letter and for the end of a token. Tokens contain only a-z.
WILDCARD = "?"
END_MARKER = "$"


def stop_word_review(
    spark: SparkSession, source_dir: str, settings: TrendSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each raw token: filter outcome, search identity count, conversion rate and entropy.

    ``next_entropy`` is the entropy, in bits, of the following token. Filler words score high.
    """
    texts = checkpoint(
        search_identities(spark, source_dir)
        .groupBy("text")
        .agg(
            F.count("*").alias("identities"),
            F.count_if(has_conversions()).alias("converted"),
        )
        .select(tokenize("text").alias("tokens"), "identities", "converted")
    )
    token_stats = (
        texts.withColumn("token", F.explode(F.array_distinct("tokens")))
        .groupBy("token")
        .agg(
            F.sum("identities").alias("num_identities"),
            (F.sum("converted") / F.sum("identities")).alias("conversion_rate"),
        )
    )
    pair_count = F.col("times")
    entropy = F.log2(F.sum(pair_count)) - F.sum(
        pair_count * F.log2(pair_count)
    ) / F.sum(pair_count)
    next_token_entropy = (
        texts.select("*", F.posexplode("tokens").alias("offset", "token"))
        .where(F.col("offset") + 1 < F.size("tokens"))
        .groupBy("token", F.get("tokens", F.col("offset") + 1))
        .agg(F.sum("identities").alias("times"))
        .groupBy("token")
        .agg(F.when(F.count("*") == 1, 0.0).otherwise(entropy).alias("next_entropy"))
    )
    treatment = (
        F.when(F.col("token").isin(*settings.stop_words), "stop")
        .when(F.length("token") <= settings.minimum_token_length, "short")
        .otherwise("kept")
    )
    return token_stats.join(next_token_entropy, "token", "left").select(
        "token",
        treatment.alias("treatment"),
        "num_identities",
        "conversion_rate",
        "next_entropy",
    )


def spelling_variants(
    spark: SparkSession, source_dir: str, min_length: int = 4, min_ratio: int = 10
) -> DataFrame:
    """Find tokens at edit distance 1 from a token with at least ``min_ratio`` times as many users.

    An edit is an insertion, deletion, substitution or adjacent transposition. To avoid pairwise
    comparison, both sides generate patterns with at most one wildcard as join keys, which match
    exactly when the tokens are one edit apart. Only the token with the most users is kept per
    pattern, so the join has at most one match per row. Patterns are 64-bit hashes and tokens are
    represented by their rank, so the cost is linear in token length.
    """
    num_users = F.col("num_users")
    tokens = checkpoint(
        clean_searches(spark, source_dir)
        .select("user_id", F.explode(clean_tokens("text")).alias("token"))
        .groupBy("token")
        .agg(F.count_distinct("user_id").alias("num_users"))
        .transform(number_rows, [], [num_users.desc(), "token"])
    )
    candidate_pattern = F.when(
        F.col("letter") == END_MARKER, F.col("unedited")
    ).otherwise(F.col("replaced"))
    top_candidate_per_pattern = (
        _build_edit_hashes(tokens.where(num_users >= min_ratio))
        .groupBy(candidate_pattern.alias("pattern"))
        .agg(
            F.min("rank").alias("correction_rank"),
            F.max(num_users).alias("correction_users"),
        )
    )
    edit_hashes = F.array("inserted", "replaced", "deleted", "swapped")
    corrections = (
        _build_edit_hashes(tokens.where(F.length("token") >= min_length))
        .select("rank", num_users, F.explode(edit_hashes).alias("pattern"))
        .join(top_candidate_per_pattern, "pattern")
        .where(F.col("correction_users") >= num_users * min_ratio)
        .groupBy("rank")
        .agg(F.min("correction_rank").alias("correction_rank"))
    )
    correction_lookup = tokens.select("rank", "token", num_users).toDF(
        "correction_rank", "correction", "correction_users"
    )
    return skew_join(
        corrections.join(tokens, "rank"), correction_lookup, ["correction_rank"]
    ).select("token", "num_users", "correction", "correction_users")


def spelling_corrected_trends(
    spark: SparkSession, source_dir: str, num_trends: int = DEFAULT_SETTINGS.top_k
) -> DataFrame:
    """Return the top bigrams after applying spelling corrections.

    ``score_as_typed`` is the uncorrected score; null if the bigram was never spelled correctly.
    """
    # Key on a hash to avoid shuffling the full text with each of its tokens.
    text_key = F.unhex(F.sha2("text", 256))
    identities = checkpoint(search_identities(spark, source_dir)).withColumn(
        "text_key", text_key
    )
    word = F.coalesce("correction", "token").alias("word")
    ordered_words = F.sort_array(F.collect_list(F.struct("offset", word)))
    # Each distinct text is corrected once, and a group holds only the tokens of that text.
    corrected_texts = (
        identities.select("text_key", "text")
        .distinct()
        .select("text_key", F.posexplode(clean_tokens("text")).alias("offset", "token"))
        .transform(skew_join, spelling_variants(spark, source_dir), ["token"], "left")
        .groupBy("text_key")
        .agg(F.array_join(ordered_words["word"], " ").alias("corrected"))
    )
    corrected_identities = skew_join(identities, corrected_texts, ["text_key"])
    uncorrected_scores = phrase_scores(identities).select("ngram", "engagement_score")
    return (
        get_top_bigrams(
            corrected_identities.withColumn("text", F.col("corrected")), num_trends
        )
        .join(uncorrected_scores.toDF("ngram", "score_as_typed"), "ngram", "left")
        .select("rank", *SCORED_COLUMNS, "score_as_typed")
    )


def _build_edit_hashes(tokens: DataFrame) -> DataFrame:
    """Return one row per token ``letter`` and end marker, with a hash of each edit at that offset.

    A pattern's hash is the XOR of its (letter, position) hashes. An edit preserves the prefix and
    shifts the suffix by at most one position, so both can be derived from cumulative XORs.
    """
    letter = F.col("letter")
    offset = F.col("offset")
    wildcard = F.lit(WILDCARD)
    token_window = Window.partitionBy("rank")
    ordered_window = token_window.orderBy(offset)

    def hash_char(char: Column, shift: int = 0) -> Column:
        return F.xxhash64(char, offset + shift)

    def xor(*terms: Column) -> Column:
        return reduce(lambda left, right: left.bitwiseXOR(right), terms)

    def hash_suffix(shift: int) -> Column:
        return xor(
            *(
                F.bit_xor(hash_char(letter, shift)).over(window)
                for window in (token_window, ordered_window)
            )
        )

    letters = F.posexplode(F.split(F.concat("token", F.lit(END_MARKER)), "")).alias(
        "offset", "letter"
    )
    helper_columns = {
        "unedited": F.bit_xor(hash_char(letter)).over(token_window),
        "head": xor(
            F.bit_xor(hash_char(letter)).over(ordered_window), hash_char(letter)
        ),
        "pulled": hash_suffix(-1),
        "pushed": hash_suffix(1),
        "next": F.lead(letter, default=END_MARKER).over(ordered_window),
    }
    token_hash, prefix_hash, suffix_shifted_left, suffix_shifted_right, next_letter = (
        map(F.col, helper_columns)
    )
    hash_without_letter = xor(token_hash, hash_char(letter))
    edit_hashes = {
        "inserted": xor(
            prefix_hash, hash_char(wildcard), hash_char(letter, 1), suffix_shifted_right
        ),
        "replaced": xor(hash_without_letter, hash_char(wildcard)),
        "deleted": xor(prefix_hash, suffix_shifted_left),
        "swapped": xor(
            hash_without_letter,
            hash_char(next_letter, 1),
            hash_char(next_letter),
            hash_char(letter, 1),
        ),
    }
    return (
        tokens.select("rank", "num_users", letters)
        .withColumns(helper_columns)
        .withColumns(edit_hashes)
    )
