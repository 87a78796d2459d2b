"""Join helpers that handle key skew and prefilter rows to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT_COLUMN = "_spread"
STREAM_SALTS = 16
# Enough bits to distinguish most keys in a sort. More would only increase the shuffle size.
_SALT_MASK = 2**16 - 1
_FILTER_WORDS = 2**20


def skew_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows``, which may have skewed keys, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle and no later step relies on the join's partitioning. A plain join to an
    aggregate on the same keys, or one followed by such an aggregate, breaks these conditions and
    leaves the hot key in one task. Also joining on a hash of the keys gives the join its own
    partitioning. The result is the same, and Spark still broadcasts the lookup if it is small
    enough. The join keys must have the same types on both sides.

    Stateful streams run without AQE, so streaming rows are salted instead.
    """
    if rows.isStreaming:
        rows = rows.withColumn(
            _SALT_COLUMN, F.pmod(F.hash(*rows.columns), F.lit(STREAM_SALTS))
        )
        lookup = lookup.withColumn(
            _SALT_COLUMN, F.explode(F.lit(list(range(STREAM_SALTS))))
        )
    else:
        key_hash = F.xxhash64(*join_keys).bitwiseAND(_SALT_MASK)
        rows, lookup = (df.withColumn(_SALT_COLUMN, key_hash) for df in (rows, lookup))
    return rows.join(lookup, [_SALT_COLUMN, *join_keys], how).drop(_SALT_COLUMN)


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match ``keys``, plus some false positives, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter capped at ``_FILTER_WORDS`` words, so more keys only
    raise the false positive rate. The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
