import math

import pytest

from tests.comparing import sorted_rows
from trendloom.operators.quality import (
    QualityError,
    check_range,
    failed_tests,
    quality_gate,
    require_quality,
)

SCHEMA = "ngram string, engagement_score double, normalized_score double"
VALID_ROWS = [("a", 2.0, 1.0), ("A", 1.0, 0.5), ("a ", 0.0, 0.0)]
# One synthetic violation for each of the five quality checks.
INVALID_ROWS = [
    ("a", 1.0, 0.5),
    (None, 1.0, 0.5),
    ("b", None, 0.5),
    ("c", 1.0, None),
    ("d", 1.0, 1.5),
]


@pytest.mark.parametrize("table", [VALID_ROWS, []])
def test_valid_and_empty_tables_pass(spark, table):
    trends = spark.createDataFrame(table, SCHEMA)
    assert sorted_rows(quality_gate(trends)) == [(len(table), 0, 0, 0, 0, 0, True)]
    require_quality(trends)


@pytest.mark.parametrize("fault", INVALID_ROWS)
def test_single_violation_raises_quality_error(spark, fault):
    with pytest.raises(QualityError):
        require_quality(spark.createDataFrame([*VALID_ROWS, fault], SCHEMA))


def test_violations_are_counted_and_reported_by_check(spark):
    trends = spark.createDataFrame(VALID_ROWS + INVALID_ROWS, SCHEMA)
    assert sorted_rows(quality_gate(trends)) == [(8, 1, 1, 1, 1, 1, False)]
    assert sorted_rows(failed_tests(trends)) == [
        ("not_null_engagement_score", "b", 1),
        ("not_null_ngram", None, 1),
        ("not_null_normalized_score", "c", 1),
        ("range_normalized_score", "d", 1),
        ("unique_ngram", "a", 2),
    ]


@pytest.mark.parametrize("inclusive, failing", [(True, [3]), (False, [0, 2, 3])])
def test_range_check_rejects_nan_and_allows_null(spark, inclusive, failing):
    df = spark.createDataFrame(
        enumerate([0.0, 0.5, 1.0, math.nan, None]), "id int, x double"
    )
    assert (
        sorted(row.id for row in check_range(df, "x", 0, 1, inclusive).collect())
        == failing
    )
