"""Document fingerprints as bottom-k sketches: the k smallest hashes of a text's word shingles.

A sketch is a sorted array of longs. With fewer than k values it holds the full set and estimates
are exact; otherwise the error is about 1 / sqrt(k). Merging sketches gives the sketch of the union
(Cohen and Kaplan, 2007). Sketches must have the same k to be merged or compared.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.columns import WORD_PATTERN, let, unique_column_name

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Compute the sketch of the full text, ignoring differences in case and whitespace.

    A text of fewer than ``width`` words is one shingle. A null or blank text has an empty sketch.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_hashes) - width + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, width))
        )
        return F.when(F.size(word_hashes) > 0, hashes).otherwise(_empty_sketch())

    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    return _bottom_k(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles), k
    )


def fingerprint_documents(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    text_col: str = "text",
    sketch_col: str = "fingerprint",
) -> DataFrame:
    """Add the sketch of every row's text, without a shuffle. Equal texts get equal sketches."""
    return docs.withColumn(sketch_col, sketch(F.col(text_col), k))


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union, treating null as empty.

    To reproduce a text's sketch from chunks, they must overlap by the shingle width minus one word.
    """
    return _bottom_k(
        F.concat(F.coalesce(left, _empty_sketch()), F.coalesce(right, _empty_sketch())),
        k,
    )


def merge_sketches_by_group(
    df: DataFrame,
    by: Sequence[str],
    k: int = SKETCH_SIZE,
    sketch_col: str = "fingerprint",
) -> DataFrame:
    """Merge the sketches in each group, such as the chunks of a book or all texts from a source.

    Null keys form their own group. Spark limits each group to its k smallest values per task before
    the shuffle, so a hot key's rows are never all collected in one task.
    """
    hash_col = unique_column_name(df, "value")
    rank_col = unique_column_name(df, "rank")
    return (
        df.select(*by, F.explode_outer(sketch_col).alias(hash_col))
        .distinct()
        .withColumn(
            rank_col,
            F.rank().over(Window.partitionBy(*by).orderBy(F.asc_nulls_last(hash_col))),
        )
        .where(F.col(rank_col) <= k)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(hash_col)).alias(sketch_col))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""

    def estimate(a: Column, b: Column) -> Column:
        jaccard = F.try_divide(
            F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
        )
        return F.when(a == b, 1.0).otherwise(jaccard)

    return _compare_on_common_range(left, right, k, estimate)


def estimate_containment(query: Column, target: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``query``'s shingles in ``target``; 1 if ``query`` is empty.

    Returns null if ``target`` is so much larger that no ``query`` hash is in its sketch's range.
    """

    def estimate(a: Column, b: Column) -> Column:
        return F.try_divide(F.size(F.array_intersect(a, b)), F.size(a))

    return F.when(F.size(query) == 0, 1.0).otherwise(
        _compare_on_common_range(query, target, k, estimate)
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the shingle set's cardinality from the fraction of the hash range a sketch spans."""
    coverage = F.array_max(hashes).cast("double") / 2.0**64 + 0.5
    return F.when(F.size(hashes) < k, F.size(hashes).cast("double")).otherwise(
        (k - 1) / coverage
    )


def to_hex(hashes: Column) -> Column:
    """Format a sketch as a string with 16 hex digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda v: F.lpad(F.hex(v), 16, "0")), "")
    )


def _empty_sketch() -> Column:
    return F.array().cast("array<long>")


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _compare_on_common_range(
    left: Column, right: Column, k: int, estimate: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``estimate`` to the hash range both sketches cover, an unbiased sample of both sets."""

    def compare(max_hash: Column) -> Column:
        a, b = (
            F.filter(hashes, lambda value: value <= max_hash)
            for hashes in (left, right)
        )
        return let(
            a, lambda bound_a: let(b, lambda bound_b: estimate(bound_a, bound_b))
        )

    return let(
        F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(2**63 - 1)), compare
    )
