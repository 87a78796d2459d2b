import math
from datetime import date, datetime

import pytest

from trendloom.period import DAY, Cadence
from trendloom.settings import TrendSettings
from trendloom.stop_words import STOP_WORDS


@pytest.mark.parametrize("value", [0, -1, 1.5, "2", None, True])
@pytest.mark.parametrize(
    "name",
    [
        "ngrams_n",
        "lookback_hours",
        "top_k",
        "top_k_display",
        "attribution_lookback_hours",
    ],
)
def test_sizes_must_be_positive_integers(name, value):
    with pytest.raises(ValueError, match=name):
        TrendSettings(**{name: value})


@pytest.mark.parametrize(
    "name, value",
    [
        ("saved_item_multiplier", math.nan),
        ("minimum_token_length", -1),
        ("stop_words", "the"),
    ],
)
def test_rejects_other_invalid_settings(name, value):
    with pytest.raises(ValueError, match=name):
        TrendSettings(**{name: value})


def test_table_name_encodes_only_ngram_size_lookback_and_top_k():
    settings = TrendSettings(
        ngrams_n=3, lookback_hours=168, top_k=7, saved_item_multiplier=9
    )
    assert settings.table_name == "trends_3grams_168h_top7"


def test_stop_words_have_no_duplicates():
    assert len(STOP_WORDS) == len(set(STOP_WORDS)) == 126


def test_cadence_requires_ordered_timezone_aware_range():
    with pytest.raises(ValueError, match="no run"):
        Cadence.nightly(date(2024, 1, 2), date(2024, 1, 1))
    with pytest.raises(ValueError, match="time zone"):
        Cadence(datetime(2024, 1, 1), datetime(2024, 1, 2), DAY)
