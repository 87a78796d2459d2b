"""Data quality checks, including the five that every trend table must pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each result test name to the column that counts its failures.
RESULT_TESTS = {
    "unique_ngram": "repeated_ngrams",
    "not_null_ngram": "null_ngrams",
    "not_null_engagement_score": "null_engagement_scores",
    "not_null_normalized_score": "null_normalized_scores",
    "range_normalized_score": "out_of_range",
}


class QualityError(RuntimeError):
    """A trend table failed a result test and must not be published."""


def check_unique(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the duplicate non-null values in each group, with their count as ``num_rows``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("num_rows"))
        .where(F.col("num_rows") > 1)
    )


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows with a null in any of the given columns."""
    return df.where(F.array_contains(F.array(*map(F.isnull, columns)), True))


def check_range(
    df: DataFrame, column: str, low: float, high: float, inclusive: bool = True
) -> DataFrame:
    """Return the rows whose value is out of range. NaN fails the check and null passes."""
    return df.where(_outside(F.col(column), low, high, inclusive))


def failed_tests(trends: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the failing row count, ``num_rows``, per table, ``test_name`` and failing phrase."""
    test_columns = [
        F.col(count_column).alias(test) for test, count_column in RESULT_TESTS.items()
    ]
    return (
        _count_failing_rows(trends, by)
        .unpivot([*by, "ngram"], test_columns, "test_name", "num_rows")
        .where(F.col("num_rows") > 0)
        .select(*by, "test_name", "ngram", "num_rows")
    )


def quality_gate(trends: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per table with its row count, failure count per test and ``passed`` flag.

    The uniqueness test counts duplicated phrases; the others count rows.
    """
    count_columns = list(RESULT_TESTS.values())
    return (
        _count_failing_rows(trends, by)
        .withColumn("repeated_ngrams", F.least("repeated_ngrams", F.lit(1)))
        .groupBy(*by)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ["num_rows", *count_columns]
            )
        )
        .withColumn("passed", F.greatest(*count_columns) == 0)
    )


def require_quality(trends: DataFrame, by: Sequence[str] = ()) -> None:
    """Raise ``QualityError`` unless every table passes all result tests."""
    failure = quality_gate(trends, by).where(~F.col("passed")).drop("passed").first()
    if failure:
        raise QualityError(f"a trend table failed its tests: {failure.asDict()}")


def _outside(value: Column, low: float, high: float, inclusive: bool = True) -> Column:
    # Spark orders NaN above every number, so it is out of range without a separate check.
    return ~value.between(low, high) if inclusive else (value <= low) | (value >= high)


def _count_failing_rows(trends: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows that fail each test per table and phrase, in a single pass."""
    return trends.groupBy(*by, "ngram").agg(
        F.count("*").alias("num_rows"),
        F.when(F.count("ngram") > 1, F.count("ngram"))
        .otherwise(0)
        .alias("repeated_ngrams"),
        F.count_if(F.isnull("ngram")).alias("null_ngrams"),
        F.count_if(F.isnull("engagement_score")).alias("null_engagement_scores"),
        F.count_if(F.isnull("normalized_score")).alias("null_normalized_scores"),
        F.count_if(_outside(F.col("normalized_score"), 0, 1)).alias("out_of_range"),
    )
