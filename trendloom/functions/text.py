"""Column expressions for normalizing and tokenizing search text and extracting n-grams."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.settings import DEFAULT_SETTINGS, TrendSettings

# The code points with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Trim and lowercase text, preserving internal whitespace."""
    return F.lower(trim(text))


def tokenize(text: Column | str) -> Column:
    """Extract ASCII ``a``-``z`` tokens in order, treating all other characters as delimiters."""
    return F.regexp_extract_all(text, F.lit("[a-z]+"), 0)


def drop_short_tokens(tokens: Column, length_threshold: int) -> Column:
    """Keep the tokens that are strictly longer than ``length_threshold``."""
    return F.filter(tokens, lambda token: F.length(token) > length_threshold)


def drop_stop_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Remove stop words, preserving order and duplicates in the remaining tokens."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def clean_tokens(
    text: Column | str, settings: TrendSettings = DEFAULT_SETTINGS
) -> Column:
    """Tokenize normalized text for n-gram extraction, dropping short tokens and stop words."""
    tokens = drop_short_tokens(tokenize(text), settings.minimum_token_length)
    return drop_stop_words(tokens, settings.stop_words)


def ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of ``tokens`` as space-separated strings.

    ``tokens`` is evaluated once per word, so pass a column rather than an expensive expression.
    """
    start_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - n + 1, F.lit(0)))
    return F.transform(
        start_tokens,
        lambda word, start: F.concat_ws(
            " ", word, *(tokens[start + i] for i in range(1, n))
        ),
    )


def first_words(phrase: Column | str, count: int = 1) -> Column:
    """Return the first ``count`` words of a phrase."""
    return F.substring_index(phrase, " ", count)


def last_words(phrase: Column | str, count: int = 1) -> Column:
    """Return the last ``count`` words of a phrase."""
    return F.substring_index(phrase, " ", -count)


def token_bucket(token: Column | str, num_buckets: int) -> Column:
    """Return the zero-based hash bucket of a token."""
    return F.pmod(F.xxhash64(token), F.lit(num_buckets))


def token_buckets(token: Column | str, num_buckets: int) -> Column:
    """Aggregate a group's tokens into a set of at most ``num_buckets`` hash buckets."""
    return F.collect_set(token_bucket(token, num_buckets))
