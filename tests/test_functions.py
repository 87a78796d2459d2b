from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import sorted_rows
from tests.datasets import hours_ago
from trendloom.functions.text import (
    WHITE_SPACE,
    clean_tokens,
    ngrams,
    normalize,
    tokenize,
)
from trendloom.functions.times import (
    MICROSECOND,
    next_run_time,
    run_numbers,
    shift_timestamp,
    utc_date,
)
from trendloom.functions.wording import digest_entry, lookback_label
from trendloom.period import DAY, HOUR, Cadence
from trendloom.sources.schemas import TREND_SCHEMA

EVERY_SIX_HOURS = Cadence(hours_ago(12), hours_ago(0), 6 * HOUR)


@pytest.fixture
def value_of(spark):
    return lambda expression: sorted_rows(spark.range(1).select(expression))[0][0]


def test_normalize_trims_only_leading_and_trailing_unicode_whitespace(value_of):
    padded = f"{WHITE_SPACE}RED \t ÉCRU{WHITE_SPACE}"
    assert value_of(normalize(F.lit(padded))) == "red \t écru"


def test_normalize_preserves_zero_width_space(value_of):
    assert (
        value_of(normalize(F.lit("\N{ZERO WIDTH SPACE}a"))) == "\N{ZERO WIDTH SPACE}a"
    )


def test_only_ascii_letters_form_tokens(value_of):
    tokens = value_of(tokenize(F.lit("y2k décolleté t-shirt")))
    assert tokens == ["y", "k", "d", "collet", "t", "shirt"]


def test_clean_tokens_preserves_order_and_duplicates(value_of):
    tokens = value_of(clean_tokens(F.lit("the red xl top and red hat for men")))
    assert tokens == ["red", "top", "red", "hat"]


@pytest.mark.parametrize(
    "n, expected",
    [(1, ["a", "b", "c"]), (2, ["a b", "b c"]), (3, ["a b c"]), (4, []), (9, [])],
)
def test_ngrams(value_of, n, expected):
    assert value_of(ngrams(F.lit(["a", "b", "c"]), n)) == expected


@pytest.mark.parametrize(
    "instant, day",
    [
        (hours_ago(0), date(2024, 1, 31)),
        (hours_ago(0) - MICROSECOND, date(2024, 1, 30)),
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31)),
    ],
)
def test_utc_date(value_of, instant, day):
    assert value_of(utc_date(F.lit(instant))) == day


def test_shift_timestamp_ignores_daylight_saving(value_of):
    before_dst_start = datetime(2024, 3, 9, 12, tzinfo=UTC)
    assert (
        value_of(shift_timestamp(F.lit(before_dst_start), DAY))
        == before_dst_start + DAY
    )


@pytest.mark.parametrize(
    "after, until, expected",
    [(12, 0, [1, 2]), (99, -99, [0, 1, 2]), (11, 7, []), (0, -9, []), (99, 13, [])],
)
def test_run_numbers_excludes_start_and_includes_end(value_of, after, until, expected):
    assert (
        value_of(
            run_numbers(
                EVERY_SIX_HOURS, F.lit(hours_ago(after)), F.lit(hours_ago(until))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "age, expected",
    [(99, hours_ago(12)), (6, hours_ago(6)), (5.9, hours_ago(0)), (-1, None)],
)
def test_next_run_time(value_of, age, expected):
    assert value_of(next_run_time(EVERY_SIX_HOURS, F.lit(hours_ago(age)))) == expected


@pytest.mark.parametrize(
    "hours, label",
    [(1, "1 hours"), (24, "24 hours"), (25, "1 days"), (48, "2 days"), (168, "7 days")],
)
def test_lookback_label(value_of, hours, label):
    assert value_of(lookback_label(F.lit(hours))) == label


def test_digest_entry_uses_thousands_separators_and_two_decimals(spark):
    trend_rows = [(3, "red 100%", 1234567, 1000, 999, 0, 5.0, 0.0007)]
    ranked_df = spark.createDataFrame(trend_rows, f"rank int, {TREND_SCHEMA}")
    assert ranked_df.select(digest_entry()).first()[0] == (
        "3. *red 100%*\n    • Engagement: *0.07%*\n    • 🔎 1,234,567 | 🔗 1,000 | 🩶 999 | 👥 0\n\n"
    )
